"""Filter low-quality documents by perplexity under a language model trained on trusted text.

A model overestimates the likelihood of its own training data. The corpus is therefore split into
two folds by text hash, and each is scored by a model trained on the other's trusted documents.

Typical perplexity varies by language, so a document is ranked within its language and kept if its
quantile falls in that language's range. Junk falls above the range, and highly repetitive text
below it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from meterlake.llm import kneser_ney
from meterlake.llm.batches import select_docs_with_id
from meterlake.llm.perplexity import perplexities
from meterlake.operators.prefilter import prefilter_matches
from meterlake.session import scratch_tables, stored

# Cost of dropping a good document, relative to keeping a bad one.
GOOD_WEIGHT = 3
# Quantiles use exact document counts over perplexity buckets (steps) that are 0.5% wide.
STEPS_PER_NAT = 200


def score_quality(
    docs: DataFrame, labels: DataFrame, quantiles: tuple[float, float] | None = None
) -> DataFrame:
    """Return ``lang``, ``n_words``, ``perplexity``, ``quantile`` and ``keep`` per ``doc_id``.

    ``labels`` provides ``quality`` and ``toxic`` (0 or 1, or null for unknown) for some ids. All
    non-toxic documents of quality 1 are trusted. The range of ``quantiles`` to keep is returned
    as ``min_quantile`` and ``max_quantile``. By default each language gets the widest range that
    best fits its labels, which is the full range if it has no negative labels.

    Equal perplexities get the same quantile, and a null language is treated as its own language.
    Null or blank texts have no perplexity and aren't kept. Rows with the same id are scored as one
    document under their minimum ``lang``, and rows with a null id are dropped.
    """
    texts = select_docs_with_id(docs)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    doc_labels = labels.groupBy(doc_id).agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    trusted_ids = stored(
        doc_labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")
    )
    fold = pmod(xxhash64("text"), 2)
    fold0_scores, fold1_scores = (
        _score_held_out(texts.filter(fold == i), texts.filter(fold != i), trusted_ids)
        for i in (0, 1)
    )
    scored = stored(
        docs.filter("doc_id IS NOT NULL")
        .groupBy(doc_id)
        .agg(F.min("lang").alias("lang"))
        .join(fold0_scores.union(fold1_scores), "doc_id", "left")
        .groupBy("doc_id", "lang")
        .agg(F.sum("n_words").alias("n_words"), F.max("perplexity").alias("perplexity"))
        .join(doc_labels, "doc_id", "left")
        .withColumn("step", floor(log("perplexity") * STEPS_PER_NAT))
    )
    # A struct join key is null-safe, so rows with a null language still match.
    join_key = struct("lang", "step").alias("place")
    buckets = _steps(scored.filter("step IS NOT NULL"), quantiles)
    buckets = stored(
        buckets.select(join_key, "quantile", "min_quantile", "max_quantile", "keep")
    )
    columns = [
        "doc_id",
        "lang",
        coalesce("n_words", lit(0)).alias("n_words"),
        "perplexity",
    ]
    ranked = (
        scored.filter("step IS NOT NULL")
        .select(*columns, join_key)
        .join(buckets, "place")
    )
    blank = scored.filter("step IS NULL").select(*columns, lit(False).alias("keep"))
    return ranked.drop("place").unionByName(blank, allowMissingColumns=True)


def without_low_quality(
    docs: DataFrame, labels: DataFrame, quantiles: tuple[float, float] | None = None
) -> DataFrame:
    """Drop the rows rejected by :func:`score_quality`. Rows with a null id are kept."""
    rejected = (
        score_quality(docs, labels, quantiles).filter("NOT keep").select("doc_id")
    )
    return docs.join(stored(rejected), "doc_id", "left_anti").select(docs["*"])


def _score_held_out(
    held_out: DataFrame, train_docs: DataFrame, trusted_ids: DataFrame
) -> DataFrame:
    """Train a model on the trusted ``train_docs`` and return the perplexities of ``held_out``."""
    with scratch_tables(held_out.sparkSession) as store:
        # Prefilter so that mostly trusted text is shuffled; the shuffle also rebalances it if it
        # is concentrated in a few files. The ids are distinct, so an inner join is safe; Spark
        # would push a semi-join ahead of the prefilter.
        candidates = prefilter_matches(train_docs, trusted_ids, ["doc_id"], store)
        model = kneser_ney.train(
            candidates.join(trusted_ids.hint("merge"), "doc_id"), keep=store
        )
        return stored(perplexities(held_out, model))


def _steps(scored: DataFrame, quantiles: tuple[float, float] | None) -> DataFrame:
    """Return each language's perplexity buckets (a few thousand at most) with a ``keep`` flag."""
    lang_window = Window.partitionBy("lang")
    running_window = lang_window.orderBy("step")
    utility = expr(f"{GOOD_WEIGHT} * count_if(quality = 1) - count_if(quality = 0)")
    buckets = (
        scored.groupBy("lang", "step")
        .agg(count("*").alias("documents"), utility.alias("worth"))
        .withColumn(
            "quantile",
            F.sum("documents").over(running_window)
            / F.sum("documents").over(lang_window),
        )
    )
    if quantiles:
        buckets = buckets.withColumns(
            {
                "min_quantile": lit(float(quantiles[0])),
                "max_quantile": lit(float(quantiles[1])),
            }
        )
    else:
        # Maximum subarray: the best range ending at a bucket starts after the lowest prefix sum.
        running_sum = col("running")
        quantile = col("quantile")
        range_start = F.min(
            struct((running_sum - col("worth")).alias("before"), quantile)
        ).over(running_window)
        gain = running_sum - col("start.before")
        start_quantile = col("start.quantile")
        best_range = F.max(
            struct(gain, quantile.alias("last"), start_quantile.alias("first"))
        ).over(lang_window)
        buckets = (
            buckets.withColumn("running", F.sum("worth").over(running_window))
            .withColumn("start", range_start)
            .withColumn("best", best_range)
            .selectExpr("*", "best.first AS min_quantile", "best.last AS max_quantile")
        )
    return buckets.withColumn(
        "keep", expr("quantile BETWEEN min_quantile AND max_quantile")
    )
