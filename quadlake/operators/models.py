"""Lightweight models for run planning and document anomaly detection."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadlake.actions import run_concurrently
from quadlake.entities import Entity
from quadlake.functions import documents
from quadlake.operators.joins import lookup_join
from quadlake.operators.lookups import ROW_COUNT_SQL
from quadlake.operators.ordering import SkewAwareWindow, position
from quadlake.sources.responses import with_content
from quadlake.storage.scratch import stage

STEPS_PER_SPLIT = 10


def fit_lookup_times(responses: DataFrame) -> DataFrame:
    """Fit a least-squares regression of lookup latency on term row count for each role."""
    training_data = (
        with_content(responses.filter("elapsed_ms IS NOT NULL"))
        .filter("usable")
        .selectExpr(
            "response_id", "lookup_role", f"{ROW_COUNT_SQL} AS x", "elapsed_ms AS y"
        )
        .distinct()
    )
    slope = "if(min(x) = max(x), 0D, covar_pop(x, y) / var_pop(x))"
    return training_data.groupBy("lookup_role").agg(
        F.expr("count(*) AS examples"),
        F.expr(f"avg(y) - {slope} * avg(x) AS intercept_ms"),
        F.expr(f"{slope} AS ms_per_row"),
        F.expr(
            f"sqrt(greatest(0D, var_pop(y) - {slope} * covar_pop(x, y))) AS rmse_ms"
        ),
    )


def _build_activity_features(
    history: DataFrame, entity: Entity, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build each key's pre-cutoff ``features`` and its ``changed`` label for the next horizon."""
    start_ts, cutoff_ts, end_ts = (
        f"TIMESTAMP_NTZ '{cutoff + offset * horizon}'" for offset in (-1, 0, 1)
    )
    before_cutoff = f"inserted_at < {cutoff_ts}"
    age_days = f"timestampdiff(DAY, min(inserted_at), {cutoff_ts})"
    # Rates are comparable across cutoffs; adding one horizon smooths the rate for new keys.
    log_rate = f"ln(count_if({before_cutoff}) / (abs({age_days}) / {horizon.days} + 1))"
    log_recent_count = (
        f"ln(1 + count_if({before_cutoff} AND inserted_at >= {start_ts}))"
    )
    return (
        history.groupBy(*entity.keys)
        .agg(
            F.expr(f"count_if({before_cutoff}) AS versions_before"),
            F.expr(
                f"bool_or(NOT {before_cutoff} AND inserted_at < {end_ts}) AS changed"
            ),
            F.expr(f"array({log_rate}, {log_recent_count}) AS features"),
        )
        .filter("versions_before > 0")
    )


def _fit_change_score(activity: DataFrame) -> Column:
    """Fit a logistic regression and return a column that scores ``features`` as a probability."""
    grouped = activity.groupBy(
        F.col("features").alias("cell"), F.expr("double(changed) AS label")
    )
    # Features derive from two counts and an age in days, so a few weighted rows represent all keys.
    # Sorting them makes the fit bit-for-bit reproducible.
    weighted_rows = stage(
        grouped.count().repartition(1).sortWithinPartitions("cell", "label")
    )
    positives, total = weighted_rows.selectExpr(
        "sum(label * count)", "sum(count)"
    ).first()
    if not positives or positives == total:
        return F.lit(((positives or 0) + 1) / ((total or 0) + 2))
    training_data = weighted_rows.coalesce(1).withColumn(
        "features", array_to_vector(F.col("cell"))
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        training_data
    )
    linear_terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(linear_terms, F.lit(model.intercept))))


def predict_change_likelihood(
    history: DataFrame, entity: Entity, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Predict each key's probability of a new version within ``horizon`` after ``cutoff``.

    The model is trained with the cutoff moved back one horizon, so its labels are known by
    ``cutoff``. Later rows are used only for ``changed``, the label for evaluating the scores.
    """
    score = _fit_change_score(
        _build_activity_features(history, entity, cutoff - horizon, horizon)
    )
    scored = _build_activity_features(history, entity, cutoff, horizon).withColumn(
        "score", score
    )
    return scored.drop("features")


def _count_cluster_paths(shapes: DataFrame) -> DataFrame:
    """Count the documents that populate each path per cluster, and add the cluster's ``size``."""
    cluster_sizes = shapes.groupBy("cluster_no").agg(F.expr("sum(documents) AS size"))
    exploded_paths = shapes.selectExpr(
        "cluster_no", "documents", "explode_outer(paths) AS path"
    )
    path_counts = exploded_paths.groupBy("cluster_no", "path").agg(
        F.expr("sum(if(path IS NULL, 0, documents)) AS filled")
    )
    return lookup_join(path_counts, cluster_sizes, "cluster_no")


def _total_squared_distance(shapes: DataFrame) -> float:
    sum_of_squares_sql = "sum(cast(filled * (1 - filled / size) AS decimal(28, 12)))"
    return float(_count_cluster_paths(shapes).selectExpr(sum_of_squares_sql).first()[0])


def _compute_centroid_distances(shapes: DataFrame) -> DataFrame:
    """Compute each shape's squared distance from its cluster centroid.

    Uses exact integer arithmetic until the final division.
    """
    path_counts = stage(_count_cluster_paths(shapes))
    cluster_stats = path_counts.groupBy("cluster_no").agg(
        F.expr("cast(max(size) AS decimal(14)) AS size"),
        F.expr(
            "sum(cast(filled AS decimal(14)) * cast(filled AS decimal(14))) AS squares"
        ),
    )
    overlaps = (
        shapes.selectExpr("shape", "cluster_no", "explode_outer(paths) AS path")
        .join(path_counts, ["cluster_no", "path"], "left")
        .groupBy("shape", "cluster_no")
        .agg(
            F.expr("int(count(path)) AS path_count"),
            F.expr("coalesce(sum(filled), 0) AS shared"),
        )
    )
    distance_sql = "double(size * (path_count * size - 2 * shared) + squares) / double(size * size)"
    return lookup_join(overlaps, cluster_stats, "cluster_no").selectExpr(
        "shape", "path_count", "cluster_no", f"{distance_sql} AS distance"
    )


def _with_features(shapes: DataFrame, paths: DataFrame) -> DataFrame:
    """Add a sparse ``features`` vector with one dimension per row of the materialized ``paths``."""
    path_index = SkewAwareWindow(paths, ["vocabulary"], ["path"]).annotate(
        paths, number=position()
    )
    shape_paths = lookup_join(
        shapes.selectExpr("shape", "explode(paths) AS path"), path_index, "path"
    )
    shape_indices = shape_paths.groupBy("shape").agg(
        F.expr("sort_array(collect_list(number - 1)) AS indices")
    )
    # Spark SQL has no sparse vector constructor, but it can parse one from JSON.
    fields_sql = f"0 type, {paths.count()} size, indices, array_repeat(1, size(indices)) `values`"
    vector_json = F.expr(f"to_json(struct(struct({fields_sql}) AS features))")
    vector = F.from_json(
        vector_json, StructType().add("features", VectorUDT())
    ).features
    indices = F.coalesce("indices", F.array())
    indexed = shapes.join(shape_indices, "shape", "left").withColumn("indices", indices)
    return indexed.select(*shapes.columns, vector.alias("features"))


def _run_bisecting_kmeans(
    vectors: DataFrame, num_clusters: int, max_iter: int
) -> DataFrame:
    """Assign clusters with bisecting k-means, which is deterministic as it does not sample rows."""
    kmeans = BisectingKMeans(
        k=num_clusters, maxIter=max_iter, seed=0, weightCol="documents"
    )
    predictions = kmeans.fit(vectors).transform(vectors)
    return stage(
        predictions.drop("features").withColumnRenamed("prediction", "cluster_no")
    )


def cluster_by_shape(
    current: DataFrame,
    entity: Entity,
    sections: Sequence[str],
    num_clusters: int,
    max_iter: int = STEPS_PER_SPLIT,
) -> DataFrame:
    """Cluster documents by their populated paths; a large ``distance`` indicates an outlier.

    K-means runs on the distinct shapes, weighted by document count, with one dimension per path
    and ``max_iter`` iterations per split. It can converge to a poor local optimum, so its result is
    used only if it beats a baseline that groups documents by which ``sections`` they populate.
    """
    if num_clusters < max(2, 2 ** len(sections)):
        raise ValueError(
            f"{num_clusters} clusters cannot tell {len(sections)} sections apart"
        )
    paths = documents.leaf_paths(entity.document).alias("paths")
    doc_shapes = stage(
        current.select(*entity.keys, paths).selectExpr("*", "md5(to_json(paths)) shape")
    )
    shapes = stage(
        doc_shapes.groupBy("shape", "paths").agg(F.expr("count(*) AS documents"))
    )
    section_bits = [
        F.exists("paths", lambda path: path.startswith(f"{section}/")).cast("int")
        * 2**bit
        for bit, section in enumerate(sections)
    ]
    best = shapes.withColumn("cluster_no", sum(section_bits, F.lit(0)))
    vocabulary = stage(
        shapes.selectExpr("'all' AS vocabulary", "explode(paths) AS path").distinct()
    )
    if not vocabulary.isEmpty():
        candidate = _run_bisecting_kmeans(
            stage(_with_features(shapes, vocabulary)), num_clusters, max_iter
        )
        baseline_cost, candidate_cost = run_concurrently(
            current.sparkSession,
            lambda: _total_squared_distance(best),
            lambda: _total_squared_distance(candidate),
        )
        best = candidate if candidate_cost < baseline_cost else best
    clustered = lookup_join(
        doc_shapes.drop("paths"), _compute_centroid_distances(best), "shape"
    )
    return clustered.select(*entity.keys, "path_count", "cluster_no", "distance")
