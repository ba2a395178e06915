"""Quality rules judged per document and per host.

A document that breaks a hard rule (too short, or mostly repeated passages) is
rejected. Soft rules (many symbols, many repeated lines, odd word lengths) are
noisy on single documents, so they count only where the document's host breaks
the same rule habitually: failures are summed per host, the rates are shrunk
towards the rate of all hosts by a beta prior fitted to the hosts themselves,
and the host's verdict is joined back to its documents. A document that breaks
no rule stays, whatever its host is like.

Everything runs as Spark expressions; no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: Up to so many hosts, their verdicts are sent to every task; more are joined by a shuffle.
MOST_SENT = 100_000
SOFT_RULES = ("symbols", "lines", "lengths")


def _paired(keys: Column, step: int) -> Column:
    """Keys of spans twice as long: each key hashed with the one ``step`` later."""
    n = F.greatest(F.size(keys) - step, F.lit(0))
    return F.zip_with(F.slice(keys, 1, n), F.slice(keys, step + 1, n), lambda a, b: F.xxhash64(a, b))


def _covered(keys: Column) -> Column:
    """Words that lie in windows whose key occurs twice or more.

    Equal keys are neighbours once sorted; the positions found this way are
    merged, counting overlapping windows once.
    """
    ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
    n = F.size(keys) - 1
    twins = F.zip_with(F.slice(ordered, 1, n), F.slice(ordered, 2, n),
                       lambda a, b: F.when(a.key == b.key, F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))
    starts = F.sort_array(F.array_distinct(F.flatten(twins)))
    total = F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda s, at: F.struct((s.words + F.least(F.lit(WINDOW), at - s["last"])).alias("words"), at.alias("last")))
    return total.words


def measure(docs: DataFrame, text: str = "text", host: str = "source",
            carry: list[str] | None = None) -> DataFrame:
    """Measurements of each whole text.

    Returns ``document`` (a struct of the columns in ``carry``, all by default,
    so that no name can clash), ``host`` and the long columns n_words,
    word_chars (characters in words), n_symbols, n_lines (lines with a word),
    n_dup_lines (those equal to an earlier one) and n_repeat_words (words in
    windows of eight words that occur twice or more). A null text has no words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("document"),
                       F.col(host).cast("string").alias("host"), body.alias("body"),
                       F.array_remove(F.split(body, SPACES), "").alias("words"),
                       F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    rows = rows.select(
        "document", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("body", "[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("keys"))
    for step in (1, 2, 4):
        rows = rows.withColumn("keys", _paired(F.col("keys"), step))
    repeated = F.size(F.array_distinct("keys")) < F.size("keys")
    return rows.select(*(c for c in rows.columns if c != "keys"),
                       F.when(repeated, _covered(F.col("keys"))).otherwise(0).cast("long").alias("n_repeat_words"))


def hard_failure() -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def soft_failures(symbols: float = 0.1, lines: float = 0.3, lengths: tuple[float, float] = (3.0, 10.0)) -> dict[str, Column]:
    """The soft rules: symbols per word, share of repeated lines, mean word length."""
    return {
        "symbols": F.col("n_symbols") > symbols * F.col("n_words"),
        "lines": F.col("n_dup_lines") > lines * F.col("n_lines"),
        "lengths": ~F.col("word_chars").between(lengths[0] * F.col("n_words"), lengths[1] * F.col("n_words")),
    }


def beta_prior(mean: float | None, variance: float | None, strongest: float = 1e4) -> tuple[float, float]:
    """The beta distribution with this mean and variance of the hosts' rates.

    Rates that hardly differ give a strong prior, at most ``strongest`` documents'
    worth; without hosts, or with rates of 0 and 1 alone, it is uniform.
    """
    if mean is None or not 0 < mean < 1:
        return (1.0, 1.0) if mean is None else (mean + 1e-3, 1 - mean + 1e-3)
    weight = strongest if not variance else min(strongest, mean * (1 - mean) / variance - 1)
    return (1.0, 1.0) if weight <= 0 else (mean * weight, (1 - mean) * weight)


def judge(docs: DataFrame, text: str = "text", host: str = "source", carry: list[str] | None = None,
          worst_rate: float = 0.5) -> DataFrame:
    """Each document with its measurements and a verdict.

    Adds to the columns of :func:`measure`: base_failed (a hard rule is broken),
    host_rules (the soft rules that the host breaks at a shrunk rate above
    ``worst_rate``) and kept. Documents without a host count as one host. An
    empty table gives an empty result.
    """
    rules = soft_failures()
    rows = measure(docs, text, host, carry).withColumn("base_failed", hard_failure())
    rows = materialize(rows.withColumns({f"soft_{r}": rules[r] for r in SOFT_RULES}), "measured-documents")
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), *(F.count_if(f"soft_{r}").alias(r) for r in SOFT_RULES))
    spread = hosts.agg(F.count("*").alias("hosts"), *(f(F.col(r) / F.col("n")).alias(f"{k}_{r}") for r in SOFT_RULES
                         for k, f in (("mean", F.avg), ("var", F.var_pop)))).first()
    verdicts = []
    for r in SOFT_RULES:
        a, b = beta_prior(spread[f"mean_{r}"], spread[f"var_{r}"])
        verdicts.append(F.when((F.col(r) + a) / (F.col("n") + a + b) > worst_rate, F.lit(r)))
    verdict = hosts.select(F.col("host").alias("judged"), F.array_compact(F.array(*verdicts)).alias("host_rules"))
    if spread["hosts"] <= MOST_SENT:
        verdict = F.broadcast(verdict)
    broken = F.array_compact(F.array(*(F.when(F.col(f"soft_{r}"), F.lit(r)) for r in SOFT_RULES)))
    return (rows.join(verdict, F.col("host").eqNullSafe(F.col("judged")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.arrays_overlap(broken, F.col("host_rules")))
            .drop("judged", *(f"soft_{r}" for r in SOFT_RULES)))
