"""The catalogue as DataFrames, built from landed pages, runs and tag lists.

``Build`` wires sources to operators once per call, so every job shares the
same definitions: one parse of each page body, one shuffle of page files by
delivery, one shuffle of title versions by mal_id, and one distinct over
bridge pairs.
"""

from collections.abc import Mapping
from functools import cached_property
from typing import Callable, Dict, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.config import BRIDGES, CHILDREN, TAG_KINDS
from seasonscope.operators import load as L
from seasonscope.operators import normalize as N
from seasonscope.operators import pages as P
from seasonscope.operators import records as R
from seasonscope.operators import runs as U
from seasonscope.sources import pages as SP
from seasonscope.sources import tables


class LazyTables(Mapping):
    """Catalogue tables built on first access, so a report plans only what it reads."""

    def __init__(self, makers: Dict[str, Callable[[], DataFrame]]):
        self._makers = makers
        self._built: Dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._makers[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._makers)

    def __len__(self) -> int:
        return len(self._makers)


class Build:
    """Lazy frames of one load over a source directory.

    ``pages`` may replace the landed page table (for example with a compacted
    copy or a stream micro-batch); ``runs`` may restrict the runs loaded.
    """

    def __init__(self, spark: SparkSession, source_dir: str, children: str = "once",
                 reject: str = "season", pages: Optional[DataFrame] = None,
                 runs: Optional[DataFrame] = None, tag_lists: Optional[DataFrame] = None,
                 files: Optional[DataFrame] = None):
        if children not in ("once", "append"):
            raise ValueError("children must be 'once' or 'append'")
        self.spark = spark
        self.source_dir = source_dir
        self.children = children
        self.reject = reject
        self._pages = pages
        self._runs = runs
        self._tag_lists = tag_lists
        self._files = files

    # ---- sources -------------------------------------------------------
    @cached_property
    def pages(self) -> DataFrame:
        if self._pages is not None:
            return self._pages
        return tables.listing_pages(self.spark, self.source_dir)

    @cached_property
    def runs(self) -> DataFrame:
        if self._runs is not None:
            return self._runs
        return tables.crawl_runs(self.spark, self.source_dir)

    @cached_property
    def tag_lists(self) -> DataFrame:
        if self._tag_lists is not None:
            return self._tag_lists
        return tables.tag_lists(self.spark, self.source_dir)

    def restricted(self, runs: DataFrame) -> "Build":
        """The same inputs with only the given runs loaded."""
        return Build(self.spark, self.source_dir, self.children, self.reject, self._pages,
                     runs, self._tag_lists, self._files)

    # ---- pages ---------------------------------------------------------
    @cached_property
    def wanted(self) -> DataFrame:
        """Deliveries requested by crawl and poll runs."""
        return U.deliveries(self.runs)

    @cached_property
    def file_flags(self) -> DataFrame:
        """Envelope flags of every landed file, without records."""
        if self._files is not None:
            return self._files.drop("records")
        return SP.parse_files(self.pages, with_records=False)

    @cached_property
    def files_raw(self) -> DataFrame:
        """Envelope flags and full variant records of every landed file.

        Files are matched with requested deliveries after this, so that no
        shuffle carries page bodies.
        """
        return SP.parse_files(self.pages)

    @cached_property
    def files_kept(self) -> DataFrame:
        """As ``files_raw`` with records reduced to the kept keys before any shuffle."""
        if self._files is not None:
            return self._files
        return self.files_raw.withColumn("records", R.keep_keys_in_array(F.col("records")))

    @cached_property
    def requested_files(self) -> DataFrame:
        """The files of ``files_kept`` that belong to requested deliveries, for staging."""
        return self.files_kept.join(self.wanted.select(*U.DELIVERY), U.DELIVERY)

    @cached_property
    def assembled_raw(self) -> DataFrame:
        return P.assemble_records(self.files_raw, self.wanted)

    @cached_property
    def assembled(self) -> DataFrame:
        return P.assemble_records(self.files_kept, self.wanted)

    @cached_property
    def usable(self) -> DataFrame:
        return P.usable_deliveries(self.file_flags, self.wanted)

    @cached_property
    def failures(self) -> DataFrame:
        return P.page_failures(self.file_flags, self.wanted)

    # ---- records -------------------------------------------------------
    @cached_property
    def validated(self) -> DataFrame:
        return N.validate(self.assembled, self.reject)

    @cached_property
    def records(self) -> DataFrame:
        """Every validated record, rejected ones too, as a load stages it."""
        return N.parse_records(self.validated)

    @cached_property
    def parsed(self) -> DataFrame:
        return N.parse_accepted(self.validated)

    @cached_property
    def winners(self) -> DataFrame:
        return L.winning_versions(self.parsed)

    # ---- catalogue -----------------------------------------------------
    @cached_property
    def tag_dimensions(self) -> DataFrame:
        return L.tag_dimension_rows(self.tag_lists)

    @cached_property
    def pairs(self) -> DataFrame:
        return L.bridge_pairs(self.parsed)

    def child(self, table: str) -> DataFrame:
        source = self.winners if self.children == "once" else self.parsed
        return L.child_rows(source, table).select(*L.CHILD_COLUMNS[table])

    @cached_property
    def tables(self) -> Mapping:
        """The fourteen catalogue tables (without row ids), built on first access."""
        makers: Dict[str, Callable[[], DataFrame]] = {
            "seasons": lambda: L.season_rows(self.usable),
            "anime": lambda: L.title_rows(self.winners),
        }
        for kind in TAG_KINDS:
            makers[kind] = (lambda k: lambda: self.tag_dimensions.where(F.col("kind") == k)
                            .drop("kind"))(kind)
        for kind in TAG_KINDS:
            makers[BRIDGES[kind][0]] = (lambda k: lambda: L.bridge_table(self.pairs, k))(kind)
        for table in CHILDREN:
            makers[table] = (lambda t: lambda: self.child(t))(table)
        return LazyTables(makers)
