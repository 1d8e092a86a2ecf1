"""The chain of written tables derived from one folder of input tables.

``PostTables(spark, folder)`` reads ``posts.parquet`` of the folder and builds, on first use,
the typed post table, the copy lookups, the author feature table and the post feature table. Each is written once per
input (see ``coordscope.artifacts``) and later jobs read the written table, so the lineage of a
job starts at the last written table it depends on instead of the raw scan.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coordscope import artifacts
from coordscope.operators import authors as A
from coordscope.operators import lookups
from coordscope.operators import post_features as PF
from coordscope.session import apply_conf, table_path
from coordscope.sources import posts as S
from coordscope.sources import texts as TX

log = logging.getLogger(__name__)


class PostTables:
    """Tables of one folder; with ``until``, of the posts collected before that UTC time only."""

    def __init__(self, spark: SparkSession, folder: str, rebuild: bool = False, until: str | None = None):
        # The jobs rely on UTC session time and ANSI arithmetic, whoever built the session.
        apply_conf(spark)
        self.spark = spark
        self.folder = folder
        self.rebuild = rebuild
        self.until = until
        self.posts_path = table_path(folder, "posts")

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def base(self, name: str) -> str:
        if self.until:
            name = f"until-{''.join(c for c in self.until if c.isalnum())}/{name}"
        return artifacts.artifact_base(self.spark, name, self.posts_path)

    @cached_property
    def raw(self) -> DataFrame:
        posts = S.read_posts(self.spark, self.posts_path)
        return posts.where(F.col("ingested_at") < F.lit(self.until).cast("timestamp")) if self.until else posts

    @cached_property
    def posts(self) -> DataFrame:
        """One row per post with stored and typed columns, written once per input; jobs read its
        columns back instead of repeating the de-duplication shuffle over the raw scan. Counts of
        stored rows and unreadable dates are observed while it is written (no extra pass)."""
        metrics = Observation("posts_ingest")
        built = []

        def build() -> DataFrame:
            built.append(True)
            return S.typed_posts(self.raw, metrics)

        df = artifacts.build_or_reuse(self.spark, self.base("posts"), build, self.rebuild)
        if built:
            m = metrics.get
            log.warning("posts stored: %d, with an unreadable date: %d", m["stored_rows"], m["bad_dates"])
        return df

    @cached_property
    def typed(self) -> DataFrame:
        """The typed post table: times parsed, the text of the date left out."""
        return self.posts.select(*S.TYPED_COLUMNS)

    @cached_property
    def dup(self) -> DataFrame:
        return artifacts.build_or_reuse(self.spark, self.base("dup_lookup"),
                                        lambda: lookups.dup_lookup(self.raw), self.rebuild)

    @cached_property
    def kw(self) -> DataFrame:
        return artifacts.build_or_reuse(self.spark, self.base("kw_lookup"),
                                        lambda: lookups.kw_lookup(self.raw), self.rebuild)

    @cached_property
    def author_features(self) -> DataFrame:
        return artifacts.build_or_reuse(
            self.spark, self.base("author_features"),
            lambda: A.author_features(self.spark, self.typed, self.dup), self.rebuild,
        )

    @cached_property
    def medians(self) -> dict[str, float]:
        return A.author_medians(self.author_features)

    @cached_property
    def post_features(self) -> DataFrame:
        return artifacts.build_or_reuse(
            self.spark, self.base("post_features"),
            lambda: PF.post_features(self.spark, self.typed, self.dup, self.kw,
                                     self.author_features, self.medians),
            self.rebuild,
        )

    @cached_property
    def incoming(self) -> DataFrame:
        return TX.read_incoming(self.spark, self.path("incoming_texts"))

    @cached_property
    def watchlist(self) -> DataFrame:
        return TX.read_watchlist(self.spark, self.path("watchlist"))
