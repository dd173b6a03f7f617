"""Synthetic text and edge-case rows for the corpus tests."""

import random

from quadlake.actions import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = [
    "ba",
    "ne",
    "lo",
    "ri",
    "tum",
    "sel",
    "ka",
    "vé",
    "ño",
    "dü",
    "pra",
    "mon",
    "is",
    "el",
]
STOP_WORDS = ["the", "of", "and", "a", "to", "in"]


class TextGenerator:
    """Deterministic generator of synthetic words, sentences and edits."""

    def __init__(self, seed=0):
        self.random = random.Random(seed)

    def word(self):
        if self.random.random() < 0.3:
            return self.random.choice(STOP_WORDS)
        return "".join(self.random.choices(SYLLABLES, k=self.random.randint(2, 4)))

    def words(self, count):
        return [self.word() for _ in range(count)]

    def text(self, num_words):
        words = self.words(num_words)
        for i in range(0, num_words, 11):
            words[i] = words[i].capitalize()
            words[i - 1] += "."
        return " ".join(words)

    def with_changed_words(self, text, count):
        words = text.split(" ")
        for i in self.random.sample(range(len(words)), count):
            words[i] = f"new{self.random.randrange(10**9)}"
        return " ".join(words)

    def with_typos(self, text, count):
        chars = list(text)
        for _ in range(count):
            i = self.random.randrange(len(chars))
            char = self.random.choice("xyz")
            num_replaced, replacement = self.random.choice(
                [(0, char), (1, char), (1, "")]
            )
            chars[i : i + num_replaced] = replacement
        return "".join(chars)


def make_edge_case_rows(text, other_text):
    """Return rows covering nulls, blanks, a duplicate, two texts with one ID, and min/max IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t"),
        (None, None),
        (None, text),
        (903, text),
        (903, text),
        (903, other_text),
        (2**63 - 1, other_text),
        (-(2**63), "\0😀"),
    ]


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    return create_small_df(spark, rows, schema).repartition(3)


def with_clashing_columns(df, *extra_names):
    """Add columns whose names collide with intermediate and output columns, all set to 'mine'."""
    common_names = (
        "key",
        "_key",
        "_KEY_",
        "_fields",
        "text_key",
        "shard",
        "node",
        "start",
        "a.b",
    )
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*common_names, *extra_names))
    )


def input_columns_preserved(rows):
    return all(
        row[name] == "mine"
        for row in rows
        for name in ("key", "_key", "text_key", "a.b")
    )


def levenshtein(left, right, anywhere=False):
    """Return the edit distance between two sequences.

    If ``anywhere`` is true, return the minimum distance from ``left`` to any slice of ``right``.
    """
    row = [0 if anywhere else i for i in range(len(right) + 1)]
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_item != right_item),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def connected_components(num_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components
