"""Document toxicity scoring with a recurrent network over sliding windows.

The network is fitted on a bounded sample of the labelled documents. It is a few megabytes at most,
so it is broadcast, and scoring is one pass over the corpus without a shuffle.
"""

from __future__ import annotations

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from starwright.llm.frames import isolate_columns, stored, select_texts
from starwright.llm.texts import bounded_batches
from starwright.llm.toxicity_model import ToxicityModel, train
from starwright.sources.scratch import Scratch

_BATCH_BYTES = 2 << 20


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 32 << 20
) -> ToxicityModel:
    """Train a model on a sample of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The sample is selected by text hash and capped at ``max_rows`` distinct texts and ``max_bytes``
    of text, with half of each limit per class. Null ids, labels and texts are ignored, and a text
    with conflicting labels counts as toxic. Without labels, the model scores every text as clean.
    """
    texts = select_texts(docs).withColumn("digest", xxhash64("text")).dropna()
    labels = isolate_columns(labels, doc_id="long", toxic="int").filter(
        col("toxic").isin(0, 1)
    )
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = texts.select(
        "doc_id", "digest", octet_length("text").alias("size")
    ).distinct()
    labelled = sizes.join(doc_labels, "doc_id").filter(col("size") <= max_bytes // 2)
    labelled = labelled.groupBy("digest", "size").agg(F.max("toxic").alias("toxic"))

    with Scratch(docs.sparkSession) as scratch:
        labelled = stored(labelled, scratch)
        clean, toxic = (
            labelled.filter(col("toxic") == label)
            .orderBy("digest")
            .limit(max_rows // 2)
            for label in (0, 1)
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("digest")
        )
        selected = clean.union(toxic).withColumn("so_far", cumulative_bytes)
        selected = selected.filter(col("so_far") <= max_bytes // 2).select(
            "digest", "toxic"
        )
        sample = texts.join(broadcast(selected), "digest").select(
            "digest", "toxic", "text"
        )
        sample = sample.distinct().toArrow().sort_by("digest")
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the highest toxicity probability of any window.

    The score depends only on the full text, so identical texts get the same score. Null texts and
    texts without words score 0. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(asdict(model))

    def score_partition(batches):
        model = ToxicityModel(**broadcast_model.value)
        for batch in bounded_batches(batches, _BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    return select_texts(docs).mapInArrow(score_partition, "doc_id long, score double")
