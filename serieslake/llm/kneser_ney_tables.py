"""The ``kneser_ney`` models as Spark tables, for n-gram sets too large for a task's memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    log2,
    shiftrightunsigned,
    sort_array,
    struct,
)

from serieslake.llm.kneser_ney import CHAR_BITS, ORDER
from serieslake.llm.staging import StagedTable, stage


class KneserNeyTables:
    """One model per language in ``names``, with the same probabilities as ``KneserNey``."""

    def __init__(self, counts: DataFrame):
        """Fit the models from the count ``n`` (>= 1) per ``lang`` and highest-order ``gram``."""
        min_counts = stage(counts.groupBy("lang").agg(F.min("n").alias("rarest")))
        self.names = sorted(row.lang for row in min_counts.rows.collect())
        counts = counts.join(min_counts.lookup, "lang").selectExpr(
            "lang", "gram", "n div rarest AS n"
        )
        n = col("n")
        total = col("total")
        discount = col("discount")
        n1 = count_if(n == 1) + 1
        n2 = count_if(n == 2) + 0.5
        discounted_prob = ((n - discount) / total).cast("float").alias("share")
        backoff = (discount * col("kinds") / total).cast("float")
        self._levels: list[tuple[StagedTable, StagedTable]] = []
        for order in range(ORDER, 0, -1):
            counts = counts.withColumn("context", shiftrightunsigned("gram", CHAR_BITS))
            discounts = counts.groupBy("lang").agg(
                (n1 / (n1 + 2 * n2)).alias("discount")
            )
            contexts = stage(
                counts.groupBy("lang", "context")
                .agg(F.sum(n).alias("total"), count("*").alias("kinds"))
                .join(broadcast(discounts), "lang")
                .withColumn("backoff", backoff)
            )
            with_context = counts.join(contexts.lookup, ["lang", "context"])
            discounted_probs = stage(
                with_context.select(
                    "lang", col("gram").alias("ending"), discounted_prob
                )
            )
            self._levels.insert(0, (discounted_probs, contexts))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            by_suffix = discounted_probs.rows.groupBy(
                "lang", _ngram_suffix("ending", order - 1).alias("gram")
            )
            counts = by_suffix.agg(count("*").alias("n"))

    def bits(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct ``gram`` with the surprisal of its last character.

        The ``bits`` array has one entry per language, in ``names`` order.
        """
        probs = (
            ngrams.select("gram")
            .distinct()
            .withColumn("lang", explode(lit(self.names)))
        )
        probs = probs.withColumn("chance", lit(0.5**CHAR_BITS))
        for order, (discounted_probs, contexts) in enumerate(self._levels, 1):
            probs = (
                probs.withColumn("ending", _ngram_suffix("gram", order))
                .withColumn("context", shiftrightunsigned("ending", CHAR_BITS))
                .join(discounted_probs.lookup, ["lang", "ending"], "left")
                .join(contexts.lookup, ["lang", "context"], "left")
                .selectExpr(
                    "gram", "lang", "nvl(share, 0) + nvl(backoff, 1) * chance AS chance"
                )
            )
        bits_by_lang = sort_array(
            collect_list(struct("lang", (-log2("chance")).alias("bits")))
        )
        return probs.groupBy("gram").agg(bits_by_lang["bits"].alias("bits"))


def _ngram_suffix(ngram_col: str, length: int) -> Column:
    return (
        col(ngram_col)
        if length == ORDER
        else col(ngram_col).bitwiseAND((1 << length * CHAR_BITS) - 1)
    )
