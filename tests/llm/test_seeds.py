from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from quadlake.llm.arrays import flatten, mix64, rows_of
from quadlake.llm.corpus import select_keyed_texts, stage_and_release, text_bytes
from quadlake.llm.seeds import (
    Seeds,
    assign_shards,
    join_shared_seeds,
    mark_shared_seeds,
)
from quadlake.storage.scratch import interim, scratch_scope, stage
from tests.helpers import assert_same_rows, list_files
from tests.llm.texts import table


@pytest.mark.parametrize("mark", [False, True])
def test_shared_seeds_map_to_first_occurrence_and_shards_are_deduplicated(spark, mark):
    def extract_byte_seeds(docs):
        data, offsets = flatten(docs["text"])
        rows = rows_of(offsets)
        positions = np.arange(len(data)) - offsets[rows]
        return Seeds(mix64(data.astype(np.uint64)), rows, positions, np.ones_like(rows))

    def build_match_table(docs, seeds, occurrences):
        seed_columns = {
            "doc_id": docs["doc_id"].take(seeds.row),
            "position": seeds.position,
        }
        return pa.table(seed_columns | occurrences._asdict())

    rows = [(1, "xaa"), (2, "yy"), (3, "ab"), *[(4, "ba")] * 100]
    shards = assign_shards(
        select_keyed_texts(table(spark, rows), text_bytes()), shard_bytes=50
    )
    assert shards.count > 1 and shards.texts.count() == 4
    schema = (
        "doc_id long, position long, first_id long, first_position long, total long"
    )
    a_stats, b_stats = (1, 1, 3), (3, 1, 2)
    marks_df = (
        stage_and_release(mark_shared_seeds(shards, extract_byte_seeds))
        if mark
        else None
    )
    assert_same_rows(
        join_shared_seeds(
            shards,
            extract_byte_seeds,
            build_match_table,
            schema,
            needs_positions=True,
            marks=marks_df,
        ),
        [
            (1, 1, *a_stats),
            (1, 2, *a_stats),
            (3, 0, *a_stats),
            (4, 1, *a_stats),
            (3, 1, *b_stats),
            (4, 0, *b_stats),
        ],
    )


def test_multi_pass_join_cleans_up_intermediate_files(spark, monkeypatch):
    def extract_last_digit_seeds(docs):
        rows = np.arange(len(docs))
        digits = docs["doc_id"].to_numpy() % 10
        return Seeds(
            mix64(digits.astype(np.uint64)),
            rows,
            np.zeros_like(rows),
            np.ones_like(rows),
        )

    def build_match_table(docs, seeds, occurrences):
        return pa.table(
            {"doc_id": docs["doc_id"].take(seeds.row), "first_id": occurrences.first_id}
        )

    def stage_and_record_count(df):
        staged_df = stage_and_release(df)
        row_counts[Path(urlparse(staged_df.inputFiles()[0]).path).parent] = (
            staged_df.count()
        )
        return staged_df

    row_counts = {}
    monkeypatch.setattr("quadlake.llm.seeds.SHARDS_PER_PASS", 4)
    monkeypatch.setattr("quadlake.llm.seeds.stage_and_release", stage_and_record_count)
    docs_df = table(spark, [(i, "") for i in range(80)])
    shards = assign_shards(select_keyed_texts(docs_df, text_bytes()), shard_bytes=320)
    result_df = join_shared_seeds(
        shards,
        extract_last_digit_seeds,
        build_match_table,
        "doc_id long, first_id long",
    )
    assert_same_rows(result_df, [(i, i % 10) for i in range(80)])
    remaining_counts = [
        count for folder, count in row_counts.items() if list_files(folder)
    ]
    assert (
        len(row_counts) == 6
        and len(remaining_counts) == 2
        and sum(remaining_counts) == 80
    )


def test_interim_data_is_deleted_before_derived_data(spark):
    def is_on_disk(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    with scratch_scope():
        with interim(lambda: stage(spark.range(3))) as interim_df:
            derived_df = stage(interim_df)
        assert is_on_disk(derived_df) and not is_on_disk(interim_df)
    assert not is_on_disk(derived_df)
