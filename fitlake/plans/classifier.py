"""Filling in missing product categories from the product name.

The model is a table of word weights.  A word votes for each category with
the cube of that category's share among the training products that hold the
word, so words of one category decide and common words hardly count.  The
part manufacturer and packaging vote as tagged words, which settles products
without a name.  Training is a grouped count and scoring a join, both keyed by the
words themselves, so the vocabulary may grow with the catalogue.

Products are held out for evaluation by a stable rule: those whose
``codigo`` has a CRC-32 (of its UTF-8 bytes) divisible by 5.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.plans import inputs
from fitlake.plans.layers import PRODUCT_KEYS
from fitlake.session import checkpoint_root

log = logging.getLogger(__name__)


def held_out(codigo: str = "codigo"):
    """Evaluation rows: CRC-32 of the code divisible by 5 (never a NULL code)."""
    return F.col(codigo).isNotNull() & ((F.crc32(F.col(codigo).cast("binary")) % 5) == 0)


def with_words(products: DataFrame) -> DataFrame:
    """One row per product and distinct word of its name, manufacturer and
    packaging, in column ``palavra``; every product also has the empty word."""
    words = F.split(F.lower(F.coalesce("nome_sku", F.lit(""))), r"[^\p{L}\p{N}]+")
    extra = F.array(
        F.lit(""),
        F.concat(F.lit("fabricante="), F.lower(F.coalesce("fabricante", F.lit("")))),
        F.concat(F.lit("composicao="), F.lower(F.coalesce("composicao", F.lit("")))),
    )
    return products.withColumn("palavra", F.explode(F.array_distinct(F.concat(words, extra))))


def train(products: DataFrame) -> DataFrame:
    """The votes (palavra, voto, peso) of the products that have a category
    and are not held out."""
    known = with_words(products.where(F.col("categoria").isNotNull() & ~held_out()))
    counts = known.groupBy("palavra", F.col("categoria").alias("voto")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("palavra").agg(F.sum("n").alias("total"))
    return counts.join(totals, "palavra").select("palavra", "voto", F.pow(F.col("n") / F.col("total"), 3).alias("peso"))


def predict(model: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``categoria_prevista`` to distinct products: the category with
    the most votes, ties to the first in code-point order.  The empty word
    gives every product a vote, so it is NULL only for an empty model."""
    votes = with_words(products).join(model, "palavra", "left").groupBy(*PRODUCT_KEYS, "voto").agg(
        F.round(F.sum("peso"), 9).alias("peso")
    )
    return votes.groupBy(*PRODUCT_KEYS).agg(
        F.min_by("voto", F.when(F.col("voto").isNotNull(), F.struct(-F.col("peso"), F.col("voto")))).alias("categoria_prevista")
    )


def sku_category_classifier_of(products: DataFrame, model_path: str | None = None) -> tuple[DataFrame, float]:
    """Train, save the model to the new folder ``model_path``, evaluate and
    score.  Returns the rows to fill (NULL category) and the held-out rows
    with their prediction, and the held-out accuracy."""
    spark = products.sparkSession
    products = products.select(*PRODUCT_KEYS).distinct()
    model_path = model_path or f"{checkpoint_root(spark)}/sku-category-{uuid.uuid4().hex}"
    train(products).write.parquet(model_path)
    result = predict(spark.read.parquet(model_path), products.where(F.col("categoria").isNull() | held_out()))
    evaluated = result.where(held_out() & F.col("categoria").isNotNull()).agg(
        F.avg((F.col("categoria") == F.col("categoria_prevista")).cast("double")).alias("acc")
    ).first()
    accuracy = float(evaluated["acc"]) if evaluated and evaluated["acc"] is not None else float("nan")
    log.info("held-out category accuracy: %.4f", accuracy)
    return result, accuracy


def sku_category_classifier(spark: SparkSession, source_dir: str, lake: str | None = None) -> DataFrame:
    """Predicted categories for products without one, and for the held-out
    products (whose accuracy is logged and stored next to the model)."""
    from fitlake.plans.pipeline import lake_root
    from fitlake.sources.tables import write_marker

    lake = lake or lake_root(spark, source_dir)
    model_path = f"{lake}/models/sku_category-{uuid.uuid4().hex}"
    result, accuracy = sku_category_classifier_of(inputs.catalog(spark, source_dir), model_path)
    write_marker(spark, f"{lake}/models/sku_category_accuracy.txt", f"{accuracy:.6f}\n")
    return result
