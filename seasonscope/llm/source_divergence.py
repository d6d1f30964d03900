"""How the wording of each source differs from the rest of its language.

Terms are runs of letters, with A-Z read as a-z. A language's vocabulary is the
terms that enough of its documents hold; all else is noise for a comparison of
sources. It is found without counting every term of the corpus at once:

* One pass over the texts counts documents per term. A document's terms are
  sorted, so each is known to open a new byte prefix or to share it with the term
  before; from that, distinct documents of any prefix are plain sums.
* Prefixes are extended level by level, from six bytes to twice as many each
  time. One that too few documents hold is discarded with all terms below it.
  Terms that end within their prefix are complete and stay.
* A second pass counts, by source, the terms that stayed.

Each source then gives every term of the vocabulary a smoothed share, in
billionths, and the audit reports how far shares lie apart.
"""

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.llm import bitfilter
from seasonscope.llm.wordhash import hashed_words, mix
from seasonscope.session import workspace

MIN_DOCUMENTS = 30
TERMS_LISTED = 50
FIRST_WIDTH = 6
# Different terms that a task counts before it hands them on.
TERMS_HELD = 250_000
# Prefixes and terms are broadcast up to this many bytes, and joined by a shuffle beyond.
BROADCAST_BYTES = 32 << 20
# Shares compared at once, as terms times sources.
CELLS_HELD = 2_000_000

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def opening_levels(terms: list[bytes]) -> list[int]:
    """For each of a document's sorted terms, the first level at which no term before it has the same prefix."""
    levels = [0] * len(terms)
    begins = [term[:FIRST_WIDTH] for term in terms]
    for at in [at for at in range(1, len(terms)) if begins[at] == begins[at - 1]]:
        level, width = 1, 2 * FIRST_WIDTH
        while terms[at][:width] == terms[at - 1][:width]:
            level, width = level + 1, width * 2
        levels[at] = level
    return levels


def _documents_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, how many documents hold a term and open a prefix with it at a level."""
    def rows():
        for lang, docs in found.items():
            if docs:
                terms, levels = zip(*docs)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(docs)), pa.array(terms, pa.binary()), pa.array(levels, pa.int32()),
                                                  pa.array(docs.values(), pa.int64())], names=["lang", "term", "level", "docs"])
    found: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(2)):
            terms = sorted(set(text.as_py().translate(_LETTERS).split()))
            found.setdefault(lang, Counter()).update(zip(terms, opening_levels(terms)))
            if sum(map(len, found.values())) > TERMS_HELD:
                yield from rows()
                found = {}
    yield from rows()


def _term_keys(langs: list[str], terms: pa.Array) -> np.ndarray:
    """A hash of each language and term."""
    seeds = np.array([zlib.crc32(lang.encode()) for lang in langs], dtype=np.uint64)
    hashes = [np.zeros(0, np.uint64), *(found.hashes for _, _, found in hashed_words(terms.cast(pa.large_binary()).view(pa.large_string())))]
    return mix(np.concatenate(hashes) + seeds * np.uint64(0xD1342543DE82EF95))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _term_keys(batch.column(0).to_pylist(), batch.column(1)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.ones(len(keys), np.int32))], names=["key", "level"])


def _uses(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Occurrences by language, source and term, of terms that the filter lets through.

    A row without a term stands for the language and source themselves.
    """
    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for (lang, source), counts in found.items():
                terms, n = pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())
                known = pa.array(vocabulary.value.has(_term_keys([lang] * len(terms), terms)))
                terms, n = pa.concat_arrays([pa.array([None], pa.binary()), terms.filter(known)]), pa.concat_arrays([pa.array([0]), n.filter(known)])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array([source] * len(n)), terms, n],
                                                 names=["lang", "source", "term", "n"])
        found: dict[tuple[str, str], Counter] = {}
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found.setdefault((lang, source), Counter()).update(text.as_py().translate(_LETTERS).split())
                if sum(map(len, found.values())) > TERMS_HELD:
                    yield from rows()
                    found = {}
        yield from rows()
    return uses


def _small(rows: DataFrame, row_bytes: int) -> DataFrame:
    """The rows, marked for broadcast if they are few enough."""
    return F.broadcast(rows) if rows.count() * row_bytes <= BROADCAST_BYTES else rows


def _vocabulary(counts: DataFrame, min_documents: int, folder: str) -> DataFrame:
    """The terms (lang, term) that at least ``min_documents`` documents of a language hold."""
    ended = F.concat("term", F.lit(b"\0"))  # no term holds this byte, so a prefix that ends in it is a whole term
    prefix = lambda width: F.substring(ended, 1, width)
    level, width, alive, kept = 0, FIRST_WIDTH, None, None
    while True:
        below = counts.where(F.col("level") <= level)
        if alive is not None:
            below = below.withColumn("prefix", prefix(width // 2)).join(_small(alive, width // 2 + 40), ["lang", "prefix"], "left_semi")
        (below.groupBy("lang", prefix(width).alias("prefix")).agg(F.sum("docs").alias("docs"))
         .where(F.col("docs") >= min_documents)
         .withColumn("whole", F.substring("prefix", -1, 1) == F.lit(b"\0")).write.parquet(f"{folder}/{level}"))
        found = counts.sparkSession.read.parquet(f"{folder}/{level}")
        whole = found.where("whole").select("lang", F.expr("substring(prefix, 1, length(prefix) - 1)").alias("term"))
        kept = whole if kept is None else kept.union(whole)
        alive = found.where("not whole").select("lang", "prefix")
        if alive.isEmpty():
            return kept
        level, width = level + 1, width * 2


def _share(count: str) -> F.Column:
    """The smoothed share of a term in billionths, from its count and the columns total and terms."""
    return F.expr(f"1 + (cast({count} + 5 as decimal(20, 0)) * 1000000000) div cast(total + 5 * terms as decimal(20, 0))")


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences between all sources of a language over some of its terms.

    Rows hold a term's shares where it occurs, and every source's share of an absent term.
    """
    for batch in batches:
        columns = [batch.column(i) for i in range(4)]
        langs = columns[0].to_pylist()
        low = 0
        while low < len(langs):
            absent = np.array(columns[3][low].as_py(), dtype=np.int64)
            high = low + 1
            while high < len(langs) and langs[high] == langs[low] and (high - low) * len(absent) < CELLS_HELD:
                high += 1
            shares = np.tile(absent, (high - low, 1))
            places, values = columns[1].slice(low, high - low), columns[2].slice(low, high - low)
            row = np.repeat(np.arange(high - low), places.value_lengths().to_numpy(zero_copy_only=False))
            shares[row, places.flatten().to_numpy()] = values.flatten().to_numpy()
            for one in range(len(absent)):
                apart = np.abs(shares - shares[:, one:one + 1]).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[low]] * len(absent)), pa.array(np.full(len(absent), one, np.int32)),
                     pa.array(np.arange(len(absent), dtype=np.int32)), pa.array(apart)], names=["lang", "one", "other", "value"])
            low = high


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, terms_listed: int = TERMS_LISTED) -> DataFrame:
    """How far each source's wording lies from other sources and from its whole language.

    Returns lang, source, part, item, value and rank. In part ``pair``, item is
    another source of the language and value the summed difference of all shares.
    In part ``term``, item is a term that the source uses more than its language
    does, and value the difference of that share; the first ``terms_listed`` are
    kept. Ranks count from 1 by falling value, then by item.

    Null texts, languages and sources count as empty ones. A repeated row counts
    as another document. A language without a vocabulary has pairs of value 0
    and no terms. Only the columns text, lang and source are read.
    """
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "divergence")
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    texts = docs.select(*filled).withColumn("text", F.col("text").cast("binary"))
    texts.mapInArrow(_documents_by_term, "lang string, term binary, level int, docs bigint").write.parquet(f"{folder}/documents")
    vocabulary = _vocabulary(spark.read.parquet(f"{folder}/documents"), min_documents, f"{folder}/prefixes")

    keys = vocabulary.mapInArrow(_keys, "key bigint, level int")
    known = spark.sparkContext.broadcast(bitfilter.build(keys, vocabulary.count()))
    (texts.mapInArrow(_uses(known), "lang string, source string, term binary, n bigint")
     .groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/uses"))
    uses = spark.read.parquet(f"{folder}/uses")
    used = uses.join(vocabulary, ["lang", "term"], "left_semi")
    terms = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (uses.where("term is null").select("lang", "source")
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(terms, "lang", "left").na.fill(0, ["total", "terms"])
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share("n"))

    absent = (groups.where("terms > 0").withColumn("share", _share("0")).groupBy("lang")
              .agg(F.expr("transform(array_sort(collect_list(struct(place, share))), s -> s.share)").alias("absent")))
    apart = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("found")).join(absent, "lang")
             .select("lang", "found.place", "found.share", "absent")
             .mapInArrow(_distances, "lang string, one int, other int, value bigint")
             .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    sources = groups.select("lang", "source", F.col("place").alias("one"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = (sources.join(others, "lang").where("one <> other").join(apart, ["lang", "one", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    whole = (used.groupBy("lang", "term").agg(F.sum("n").alias("n"))
             .join(groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms")), "lang")
             .select("lang", "term", _share("n").alias("usual")))
    typical = (shares.join(whole, ["lang", "term"]).where("share > usual")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                       (F.col("share") - F.col("usual")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(typical).where(F.col("rank") <= terms_listed))
