"""A quality classifier based on supervised subword embeddings (Joulin et al., "Bag of Tricks").

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding.
A text is represented by the mean of its n-gram embeddings and classified by a linear layer with
softmax. The embeddings and the layer are trained by stochastic gradient descent (SGD) on a bounded
sample of labelled texts. The fixed-size model is broadcast, so each text is scored in full on the
executor that reads it.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.llm.batches import limit_batch_bytes
from pairloom.llm.columns import select_id_and_text, named, sanitize_text, with_row_keys
from pairloom.llm.subwords import Subwords
from pairloom.plans.scratch import materialize
from pairloom.plans.skew import ensure_parallelism

NUM_CLASSES = 2
# Batch sizes in bytes of text, which bound the number of n-grams held in memory.
TRAINING_BYTES = 1 << 18
SCORING_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training limits.

    The sample is selected by text hash and capped at ``max_texts`` distinct texts and ``max_bytes``
    in total. Texts are never truncated; those larger than an eighth of ``max_bytes`` are excluded.
    SGD runs for ``epochs`` passes, or more if a small sample needs them to reach ``min_steps``
    updates.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    gram_lengths: range = range(1, 5)
    max_texts: int = 6_000
    max_bytes: int = 24 << 20
    epochs: int = 5
    min_steps: int = 10_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """``embeddings`` (one row per bucket) and ``output`` weights, trained on ``examples`` texts."""

    embeddings: np.ndarray
    output: np.ndarray
    gram_lengths: range
    examples: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityModel":
        """Train on documents labelled 0 or 1, ignoring null and other labels.

        Examples are deduplicated by text and label. Ids serve only as the join key between labels
        and texts. With no training examples, the model scores every text 0.5.
        """

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bags, targets = [], []
            for batch in limit_batch_bytes(batches, TRAINING_BYTES):
                bags += Subwords.of(
                    batch["text"], training.buckets, training.gram_lengths
                ).bags()
                targets += batch["label"].to_pylist()
            weights = [
                [matrix.tobytes()] for matrix in _fit_sgd(bags, targets, training)
            ]
            yield pa.record_batch(
                [*weights, [len(bags)]], ["embeddings", "output", "examples"]
            )

        texts = docs.select(
            named(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        doc_labels = labels.select(
            named(id_column), named(label_column).cast("int")
        ).toDF("id", "label")
        sample = _sample_examples(texts, doc_labels, training).repartition(1)
        sample = sample.sortWithinPartitions("draw", "label")
        fitted = sample.mapInArrow(
            train_partition, "embeddings binary, output binary, examples long"
        )
        *weights, num_examples = fitted.first() or (*_fit_sgd([], [], training), 0)
        shape = -1, training.dimensions
        matrices = (
            np.frombuffer(buffer, np.float32).reshape(shape) for buffer in weights
        )
        return cls(*matrices, training.gram_lengths, num_examples)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model saved to ``path`` by ``write``."""
        *weights, start, stop, num_examples = spark.read.parquet(path).first()
        embeddings, output = (np.frombuffer(buffer, np.float32) for buffer in weights)
        output = output.reshape(NUM_CLASSES, -1)
        return cls(
            embeddings.reshape(-1, output.shape[1]),
            output,
            range(start, stop),
            num_examples,
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table at ``path``, which must not exist."""
        row = {
            "embeddings": self.embeddings.tobytes(),
            "output": self.output.tobytes(),
            "gram_start": self.gram_lengths.start,
            "gram_stop": self.gram_lengths.stop,
            "examples": self.examples,
        }
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    def scores(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id and ``score``, the probability of label 1 given its full text.

        Null or empty text is scored on the end-of-text marker alone. Duplicate rows get the same
        score.
        """
        texts = select_id_and_text(docs, id_column, text_column)
        score = self._probability(docs.sparkSession, F.col("text"))
        return texts.select(F.col("id").alias(id_column), score.alias("score"))

    def keep(
        self,
        docs: DataFrame,
        threshold: float,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Keep rows scoring at least ``threshold``, or all rows if the training set was empty."""
        if not self.examples:
            return docs
        keyed_docs = ensure_parallelism(
            with_row_keys(docs, id_column, text_column), "key"
        )
        score = self._probability(docs.sparkSession, F.col("text"))
        return keyed_docs.filter(score >= threshold).select("row.*")

    def _probability(self, spark: SparkSession, text: Column) -> Column:
        # Mean pooling and the output layer are both linear, so precompute the logits per bucket.
        bucket_logits = spark.sparkContext.broadcast(self.embeddings @ self.output.T)
        num_buckets = len(self.embeddings)
        gram_lengths = self.gram_lengths

        def predict_probability(texts: pa.Array) -> pa.Array:
            mean_logits = [
                Subwords.of(batch["text"], num_buckets, gram_lengths).averages(
                    bucket_logits.value
                )
                for batch in limit_batch_bytes(
                    [pa.record_batch({"text": texts})], SCORING_BYTES
                )
            ]
            return pa.array(_softmax(np.concatenate(mean_logits))[:, 1])

        return F.arrow_udf(predict_probability, "double").asNondeterministic()(text)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample (``text``, ``label``) training examples, shuffling only the selected texts."""
    texts = texts.withColumn("draw", F.xxhash64("text", F.lit(training.seed)))
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy("draw", "label")
    sampled_keys = materialize(
        texts.selectExpr("id", "draw", "octet_length(text) AS size")
        .join(labels.filter("label IN (0, 1)").distinct(), "id")
        .filter(F.col("size") <= training.max_bytes // 8)
        .groupBy("draw", "label")
        .agg(F.min("id").alias("id"), F.max("size").alias("size"))
        .orderBy("draw", "label")
        .limit(training.max_texts)
        .withColumn("total", F.sum("size").over(cumulative_window))
        .filter(F.col("total") <= training.max_bytes)
    )
    return (
        texts.join(F.broadcast(sampled_keys), ["id", "draw"])
        .select("draw", "label", "text")
        .distinct()
    )


def _fit_sgd(
    bags: list, targets: list[int], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
    output = rng.normal(
        0, training.dimensions**-0.5, (NUM_CLASSES, training.dimensions)
    )
    output = output.astype(np.float32)
    epochs = (
        max(training.epochs, math.ceil(training.min_steps / len(bags))) if bags else 0
    )
    order = itertools.chain.from_iterable(
        rng.permutation(len(bags)) for _ in range(epochs)
    )
    for step, example_idx in enumerate(order):
        buckets, frequencies = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(output @ hidden)
        error[targets[example_idx]] -= 1
        error *= training.learning_rate * (1 - step / (epochs * len(bags)))
        # Normalize the update so the mean embedding's step size is independent of text length.
        vectors -= np.outer(frequencies / (frequencies @ frequencies), error @ output)
        embeddings[buckets] = vectors
        output -= np.outer(error, hidden) / (1 + hidden @ hidden)
    return embeddings, output


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
