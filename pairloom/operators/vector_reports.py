"""Pairwise cosine similarity statistics and k-NN classification for dense vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions import kernels
from pairloom.functions.scores import dot
from pairloom.operators.dense_joins import nearest_vectors
from pairloom.operators.features import sum_vectors, normalize_vectors
from pairloom.operators.matrix_joins import map_block_pairs
from pairloom.operators.pairs import all_pairs, sample_pairs
from pairloom.plans.ordering import top_n_per_group
from pairloom.plans.scratch import materialize, materialize_with_metrics

# By the Dvoretzky-Kiefer-Wolfowitz bound, sampling this many pairs gives about a 1 in 100,000
# chance that any percentile is off by half a percentage point or more.
QUANTILE_SAMPLE_SIZE = 250_000


def compute_score_histogram(vectors: DataFrame, num_bins: int) -> DataFrame:
    """Count the ``pairs`` in each of ``num_bins`` equal-width cosine similarity bins from -1 to 1.

    Each block pair returns only its bin counts, so individual pairs are never emitted as rows.
    """
    counts = map_block_pairs(
        vectors,
        lambda a, b: kernels.block_histogram(a, b, num_bins),
        "bin int, pairs long",
    )
    empty_bins = vectors.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    return counts.union(empty_bins).groupBy("bin").agg(F.sum("pairs").alias("pairs"))


def estimate_score_quantiles(
    vectors: DataFrame, percentiles: Sequence[int], seed: int = 42
) -> DataFrame:
    """Estimate percentiles (``pct``) of pairwise cosine similarity from a uniform sample."""
    with_norms = vectors.select(
        "id", "vector", F.sqrt(dot("vector", "vector")).alias("norm")
    )
    cosine = dot("vector_a", "vector_b") / F.expr("norm_a * norm_b")
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        sample_pairs(with_norms, "id", QUANTILE_SAMPLE_SIZE, seed)
        .agg(F.percentile_approx(cosine, fractions).alias("score"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(F.inline(F.arrays_zip("pct", "score")))
    )


def compute_label_similarity(vectors: DataFrame, label_col: str) -> DataFrame:
    """Compute the number of ``pairs`` and their ``mean_score`` within and between classes.

    The cosine similarities between two classes sum to the dot product of their summed unit vectors,
    so a single aggregation avoids enumerating the vector pairs.
    """
    labelled = normalize_vectors(vectors.filter(F.isnotnull(label_col)))
    class_sums = materialize(
        sum_vectors(labelled, label_col).withColumnRenamed(label_col, "id")
    )
    inter_class = all_pairs(class_sums, "id", "naive").select(
        "id_a", "id_b", F.expr("items_a * items_b"), dot("total_a", "total_b")
    )
    intra_class_total = (dot("total", "total") - F.col("items")) / 2
    intra_class = class_sums.filter("items > 1").select(
        "id", "id", F.expr("items * (items - 1) div 2"), intra_class_total
    )
    sums = inter_class.union(intra_class).toDF("label_a", "label_b", "pairs", "total")
    return sums.selectExpr("label_a", "label_b", "pairs", "total / pairs AS mean_score")


def predict_knn_labels(vectors: DataFrame, label_col: str, k: int) -> DataFrame:
    """Predict each null ``label_col`` as the most common label of the ``k`` nearest labelled rows.

    Returns ``id``, ``predicted_label`` (the smallest on a tie) and its ``votes``.
    """
    unlabelled = vectors.filter(F.isnull(label_col))
    # Ties are broken by ascending id, so only the first k duplicates of a vector can be neighbours.
    labelled, metrics = materialize_with_metrics(
        top_n_per_group(vectors.filter(F.isnotnull(label_col)), ["vector"], ["id"], k)
    )
    vote_counts = (
        nearest_vectors(unlabelled, labelled, metrics.rows, k)
        .join(
            labelled.select("id", label_col).toDF("partner", "predicted_label"),
            "partner",
        )
        .groupBy("id", "predicted_label")
        .agg(F.count("*").cast("int").alias("votes"))
    )
    predictions = top_n_per_group(
        vote_counts, ["id"], [F.desc("votes"), "predicted_label"], 1
    ).drop("place")
    return unlabelled.select("id").join(predictions, "id", "left").fillna(0, ["votes"])
