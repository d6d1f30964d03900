"""Document quality from rules that vote, weighed by how reliable they prove to be.

No rule decides alone. Each votes good or bad, or abstains, and
expectation-maximisation estimates from the votes of the whole corpus, without
labels, how often each rule is right about good and about bad documents. Their
votes then give every document a posterior probability of being good.

Measuring, voting and scoring are built-in column expressions in one pass over
the texts, without a shuffle of them. The estimate needs only how many documents
cast each combination of votes, at most 3 to the number of rules.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonscope.session import checkpoint_dir

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
KEEP_FROM = 0.5
GOOD, BAD, NONE = 1, -1, 0

# Rule: measure, bad when below, good from, good up to, bad when above.
RULES = {
    "symbols": ("n_symbols / word_chars", None, 0.0, 0.01, 0.05),
    "repeated_lines": ("n_dup_lines / n_lines", None, 0.0, 0.05, 0.3),
    "repeated_words": ("n_repeat_words / n_words", None, 0.0, 0.3, 0.5),
    "capitals": ("n_capitals / word_chars", None, 0.0, 0.1, 0.3),
    "word_length": ("word_chars / n_words", 2.5, 3.0, 9.0, 14.0),
    "length": ("n_words", 50.0, 80.0, None, None),
}

# What a rule is taken to do before any document is seen: the shares of good and of bad
# documents that it votes good or bad on. A rule seldom condemns a good document, and a bad
# one mostly fails a single rule. The belief weighs as much as half of the documents.
BELIEF = {GOOD: (0.9, 0.75), BAD: (0.003, 0.2), NONE: (0.097, 0.05)}
BELIEF_WEIGHT = 0.5

_SPACE = r"[\\x20\\x09-\\x0D]"
_WORD = r"[^\\x20\\x09-\\x0D]"


def measured(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text; null texts count as empty."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select(
        "doc_id", "text",
        F.expr(f"split(regexp_replace(text, '^{_SPACE}+|{_SPACE}+\\\\z', ''), '{_SPACE}+')").alias("words"),
        F.expr(f"filter(split(text, '\\n'), l -> l rlike '{_WORD}')").alias("lines"))
    counted = split.select(
        "doc_id",
        F.expr(f"if(text rlike '{_WORD}', size(words), 0)").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.expr("length(text) - length(regexp_replace(text, '[#*$%&|<>]+', ''))").cast("long").alias("n_symbols"),
        F.expr("length(text) - length(regexp_replace(text, '[A-Z]+', ''))").cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""if(size(words) < 3, array(), transform(sequence(0, size(words) - 3), i ->
                  struct(xxhash64(words[i], words[i + 1], words[i + 2]) as hash, i as at)))""").alias("windows"))
    # Equal windows are neighbours once sorted.
    ordered = counted.withColumn("windows", F.sort_array("windows"))
    found = ordered.withColumn("repeated", F.expr("""sort_array(transform(filter(windows, (w, i) ->
        get(windows, i - 1).hash <=> w.hash or get(windows, i + 1).hash <=> w.hash), w -> w.at))""")).drop("windows")
    # A word counts once however many repeated windows cover it.
    return found.withColumn("n_repeat_words", F.expr("""aggregate(transform(repeated,
        (at, i) -> least(3, coalesce(get(repeated, i + 1) - at, 3))), 0L, (sum, n) -> sum + n)""")).drop("repeated")


def votes() -> dict[str, Column]:
    """One column per rule: 1 for good, -1 for bad, 0 where the rule abstains."""
    found = {}
    for name, (measure, bad_below, good_from, good_to, bad_above) in RULES.items():
        value, vote = F.expr(measure.replace("/", "/ greatest(1, ") + ")" * ("/" in measure)), F.lit(NONE)
        good = value >= good_from if good_to is None else value.between(good_from, good_to)
        vote = F.when(good, GOOD)
        if bad_below is not None:
            vote = vote.when(value < bad_below, BAD)
        if bad_above is not None:
            vote = vote.when(value > bad_above, BAD)
        found[name] = vote.otherwise(NONE)
    return found


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their document counts.

    Returns the log odds of a good document before any vote, and for each rule
    the log odds that each of its votes adds. The start takes a document for bad
    when any rule votes so.
    """
    total = sum(patterns.values())
    n_rules = len(next(iter(patterns), ()))
    good = {pattern: 0.1 if BAD in pattern else 0.95 for pattern in patterns}
    prior, weights = 0.0, [dict.fromkeys((GOOD, BAD, NONE), 0.0) for _ in range(n_rules)]
    for _ in range(rounds if total else 0):
        goods = sum(good[p] * n for p, n in patterns.items())
        prior = math.log((goods + 1) / (total - goods + 1))
        for rule, vote in product(range(n_rules), (GOOD, BAD, NONE)):
            among_good = sum(good[p] * n for p, n in patterns.items() if p[rule] == vote)
            among_bad = sum((1 - good[p]) * n for p, n in patterns.items() if p[rule] == vote)
            believed_good, believed_bad = (share * BELIEF_WEIGHT * total for share in BELIEF[vote])
            weights[rule][vote] = (math.log((among_good + believed_good) / (goods + BELIEF_WEIGHT * total))
                                   - math.log((among_bad + believed_bad) / (total - goods + BELIEF_WEIGHT * total)))
        before = good
        good = {p: 1 / (1 + math.exp(-max(-50, min(50, prior + sum(w[v] for w, v in zip(weights, p)))))) for p in patterns}
        if max(abs(good[p] - before[p]) for p in patterns) < 1e-6:
            break
    return prior, weights


def judged(docs: DataFrame) -> DataFrame:
    """Measures, votes and verdict for every document, one row per row of ``docs``.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and more
    counts, a column vote_<rule> per rule, posterior (probability of being good),
    base_failed (fewer than ``MIN_WORDS`` words, or over half of them repeated)
    and kept. Null and empty texts fail. Only doc_id and text are read.
    """
    checkpoint_dir(docs.sparkSession)
    names = [f"vote_{name}" for name in RULES]
    voted = measured(docs).select("*", *(vote.alias(name) for name, vote in zip(names, votes().values()))).checkpoint()
    patterns = {tuple(row[:-1]): row[-1] for row in voted.groupBy(*names).count().collect()}
    prior, weights = estimate(patterns)
    log_odds = F.lit(prior)
    for name, weight in zip(names, weights or [{v: 0.0 for v in (GOOD, BAD, NONE)}] * len(names)):
        log_odds += F.when(F.col(name) == GOOD, weight[GOOD]).when(F.col(name) == BAD, weight[BAD]).otherwise(weight[NONE])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return (voted.withColumn("posterior", 1 / (1 + F.exp(-log_odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= KEEP_FROM)))
