"""Model pipelines: the 15-feature post scorer and the six-feature text scorer.

Both follow the same chain, each step a Spark job whose result is written as a small table:
clean + log1p -> robust scaler (median / IQR) -> isolation forest -> raw scores -> clip bounds
(0.1 / 99.9 percentiles) -> organic score in [0, 1]. The written scaler, forest and bounds
score new data exactly like the training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope import artifacts
from coordscope.operators import iforest as IF
from coordscope.operators import inference as INF
from coordscope.operators import post_features as PF
from coordscope.operators import scaling as SC
from coordscope.operators import scores as SS
from coordscope.plans.tables import PostTables


@dataclass
class ForestModel:
    """A fitted scorer: feature list, log-transformed features, scaler, forest and clip bounds."""

    features: list[str]
    log_features: list[str]
    scaler: dict[str, tuple[float, float]]
    forest: DataFrame
    lo: float
    hi: float
    train_raw: DataFrame | None = None

    def scaled_columns(self) -> list[str]:
        return [f"__x{i}" for i in range(len(self.features))]

    def matrix(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns as they are plus the cleaned, log-transformed, scaled features
        under internal names (so a kept column may share a feature's name)."""
        cols = []
        for name, c in zip(self.scaled_columns(), self.features):
            x = SC.clean(c)
            x = F.log1p(x) if c in self.log_features else x
            center, scale = self.scaler[c]
            cols.append(((x - F.lit(center)) / F.lit(scale)).alias(name))
        return df.select(*keep, *cols)

    def raw_scores(self, df: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
        scaled = self.matrix(df, [key, *keep])
        return IF.score_forest(scaled, self.forest, self.scaled_columns(), key, keep).drop("seed")

    def score(self, df: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
        raw = self.raw_scores(df, key, keep)
        return raw.withColumn("organic_score", SC.organic_score(F.col("raw_score"), self.lo, self.hi))


def _names(name: str, trees: int, sample_size: int, seed: int) -> tuple[str, str, str]:
    """Names of the written scaler, forest and clip bounds of a scorer."""
    run = f"{trees}_{sample_size}_{seed}"
    return f"{name}_scaler", f"{name}_forest_{run}", f"{name}_bounds_{run}"


def _fit(t: PostTables, name: str, features: list[str], log_features: list[str],
         trees: int, sample_size: int, seed: int, rebuild: bool, keep: Sequence[str] = ()) -> ForestModel:
    """Fit (or reuse the written) scaler, forest and clip bounds of one scorer.

    The scores of the posts it was fitted on are written with the columns in ``keep``.
    """
    spark, data, columns = t.spark, t.post_features, ["post_id", *keep]
    scaler_name, forest_name, bounds_name = _names(name, trees, sample_size, seed)
    prepared = SC.prepare_matrix(data, features, log_features, columns)
    scaler = SC.scaler_values(artifacts.build_or_reuse(
        spark, t.base(scaler_name), lambda: SC.fit_robust_scaler(spark, prepared, features), rebuild))
    scaled = SC.apply_robust_scaler(prepared, scaler, features, columns)
    forest = artifacts.build_or_reuse(
        spark, t.base(forest_name),
        lambda: IF.fit_forest(scaled.drop(*keep), features, trees, sample_size, [seed]), rebuild)
    train_raw = artifacts.build_or_reuse(
        spark, t.base(f"{name}_post_scores_{trees}_{sample_size}_{seed}"),
        lambda: IF.score_forest(scaled, forest, features, keep=keep).drop("seed"), rebuild)
    bounds = artifacts.build_or_reuse(
        spark, t.base(bounds_name), lambda: SC.fit_clip_bounds(spark, train_raw), rebuild).first()
    return ForestModel(features, log_features, scaler, forest, bounds["lo"], bounds["hi"], train_raw)


def _load(t: PostTables, name: str, features: list[str], log_features: list[str],
          trees: int, sample_size: int, seed: int) -> ForestModel | None:
    """The scorer fitted earlier on the posts of ``t``, or None; fits nothing."""
    parts = [artifacts.latest_version(t.spark, t.base(part)) for part in _names(name, trees, sample_size, seed)]
    if None in parts:
        return None
    scaler, forest, bounds = (t.spark.read.parquet(p) for p in parts)
    limits = bounds.first()
    return ForestModel(features, log_features, SC.scaler_values(scaler), forest, limits["lo"], limits["hi"])


# Columns written beside the score of each post.
POST_COLUMNS = ["author_hash", "ts", "language", "domain"]


def post_model(spark: SparkSession, folder: str, trees: int = IF.DEFAULT_TREES,
               sample_size: int = IF.DEFAULT_SAMPLE, seed: int = IF.DEFAULT_SEED,
               rebuild: bool = False, until: str | None = None) -> ForestModel:
    """The 15-feature post scorer of a folder's post table, or of its posts collected before ``until``."""
    t = PostTables(spark, folder, until=until)
    return _fit(t, "post_model", PF.ALL_FEATURES, SC.LOG1P_FEATURES, trees, sample_size, seed, rebuild, POST_COLUMNS)


def load_post_model(spark: SparkSession, folder: str, until: str | None = None, trees: int = IF.DEFAULT_TREES,
                    sample_size: int = IF.DEFAULT_SAMPLE, seed: int = IF.DEFAULT_SEED) -> ForestModel | None:
    """The post scorer that ``post_model`` fitted earlier, or None; fits nothing."""
    t = PostTables(spark, folder, until=until)
    return _load(t, "post_model", PF.ALL_FEATURES, SC.LOG1P_FEATURES, trees, sample_size, seed)


def text_model(spark: SparkSession, folder: str, trees: int = IF.DEFAULT_TREES,
               sample_size: int = IF.DEFAULT_SAMPLE, seed: int = IF.DEFAULT_SEED,
               rebuild: bool = False) -> ForestModel:
    """The six-feature text scorer, trained on the post table's features."""
    t = PostTables(spark, folder)
    return _fit(t, "text_model", INF.TEXT_FEATURES, INF.TEXT_LOG1P, trees, sample_size, seed, rebuild)


def load_text_model(spark: SparkSession, folder: str, trees: int = IF.DEFAULT_TREES,
                    sample_size: int = IF.DEFAULT_SAMPLE, seed: int = IF.DEFAULT_SEED) -> ForestModel | None:
    """The text scorer that ``text_model`` fitted earlier, or None; fits nothing."""
    return _load(PostTables(spark, folder), "text_model", INF.TEXT_FEATURES, INF.TEXT_LOG1P, trees, sample_size, seed)


def score_tables(spark: SparkSession, folder: str, trees: int = IF.DEFAULT_TREES, sample_size: int = IF.DEFAULT_SAMPLE,
                 seed: int = IF.DEFAULT_SEED, rebuild: bool = False) -> tuple[DataFrame, DataFrame]:
    """The organic score of every post and the score table of real authors.

    Both are written once per post table and model. The author table and the 1000 lowest authors are also
    written as CSV.
    """
    t = PostTables(spark, folder)
    run = f"{trees}_{sample_size}_{seed}"

    def score() -> DataFrame:
        model = post_model(spark, folder, trees, sample_size, seed, rebuild)
        organic = SC.organic_score(F.col("raw_score"), model.lo, model.hi)
        return model.train_raw.select("post_id", "author_hash", organic.alias("organic_score"), "ts", "language", "domain")

    posts = artifacts.build_or_reuse(spark, t.base(f"post_scores_{run}"), score, rebuild)
    authors = artifacts.build_or_reuse(spark, t.base(f"author_score_table_{run}"),
                                       lambda: SS.author_score_table(posts, t.author_features), rebuild)
    if rebuild or artifacts.latest_version(spark, t.base(f"top_bots_{run}")) is None:
        artifacts.write_csv(authors.orderBy("mean_organic_score", "author_hash"), t.base(f"author_scores_csv_{run}"))
        artifacts.write_csv(SS.top_bots(authors), t.base(f"top_bots_{run}"))
    return posts, authors


def post_scores(spark: SparkSession, folder: str, **model_args) -> DataFrame:
    """Organic score per post."""
    return score_tables(spark, folder, **model_args)[0]


def author_scores_model(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, mean, lowest and highest organic score and features of each real author, lowest mean first."""
    return score_tables(spark, folder)[1].orderBy("mean_organic_score", "author_hash")


def spot_check(spark: SparkSession, folder: str, authors: int = 50) -> DataFrame:
    """All posts of the real authors with the lowest mean score, to check the model by reading."""
    scored, table = score_tables(spark, folder)
    return SS.spot_check(PostTables(spark, folder).typed, scored, table, authors)


def forest_nodes(spark: SparkSession, folder: str, **model_args) -> DataFrame:
    """The fitted post forest as a node table."""
    return IF.node_table(post_model(spark, folder, **model_args).forest)


def forest_raw_scores(spark: SparkSession, folder: str, **model_args) -> DataFrame:
    """Raw isolation score of every post under the fitted post forest."""
    return post_model(spark, folder, **model_args).train_raw.select("post_id", "raw_score")
