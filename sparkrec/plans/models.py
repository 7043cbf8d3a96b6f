"""Model jobs: ALS, biased matrix factorisation, tuning and publishing.

Models are fitted on the train side of the time split of usable rows (2018-01-01
UTC). A fitted model is remembered for the lifetime of the SparkContext, keyed by the
table folder, its rating files and the settings, so several jobs over the same data share
one fit and changed ratings get a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import als, backtest, biased_mf, genre_fallback, metrics, new_users, prepare, tuning
from sparkrec.operators.top_items import top_items
from sparkrec.plans.profiling import usable_time_sides
from sparkrec.session import cut_lineage, run_folder, shared_dir, tables_folder
from sparkrec.sources import sinks, tables

K = 10
THRESHOLD = 4.0
_FITTED: dict = {}


def _rating_files(spark: SparkSession, folder: str):
    """A figure that changes when any file of the ratings table does; reads no column."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return tables.ratings(spark, folder).select(F.sum(file.cast("decimal(20,0)"))).first()[0]


def fitted_als(spark: SparkSession, folder: str, settings: als.AlsSettings = als.AlsSettings()):
    """The ALS model of the time-split train side, fitted once per context."""
    key = ("als", id(spark.sparkContext), folder, _rating_files(spark, folder), settings)
    if key not in _FITTED:
        train, _ = usable_time_sides(spark, folder)
        _FITTED[key] = als.fit_als(train, settings)
    return _FITTED[key]


def fitted_biased_mf(spark: SparkSession, folder: str):
    key = ("bmf", id(spark.sparkContext), folder, _rating_files(spark, folder))
    if key not in _FITTED:
        train, _ = usable_time_sides(spark, folder)
        _FITTED[key] = biased_mf.fit(train)
    return _FITTED[key]


def als_fit(spark: SparkSession, folder: str) -> DataFrame:
    """User and item factors of non-negative ALS (rank 10, 10 iterations, reg 0.1)."""
    return als.factors(fitted_als(spark, folder))


def als_predict(spark: SparkSession, folder: str) -> DataFrame:
    """ALS predictions for test rows whose user and item have factors."""
    _, test = usable_time_sides(spark, folder)
    return als.predict(fitted_als(spark, folder), test).select("user_id", "item_id", "rating", "ts", "prediction")


def recommend_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 ALS items for every user with factors."""
    return als.recommend_all_users(fitted_als(spark, folder), n=K)


def recommend_for_users(spark: SparkSession, folder: str) -> DataFrame:
    """Top-5 ALS items for the users active in the rating change feed."""
    users = tables.rating_events(spark, folder).select("user_id")
    return als.recommend_for_users(fitted_als(spark, folder), users, n=5)


def recommend_for_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 items for users without any train rating, from their test ratings and the model as it is."""
    shared_dir(spark)
    settings = als.AlsSettings()
    train, test = usable_time_sides(spark, folder)
    items = fitted_als(spark, folder, settings).itemFactors
    new = test.join(prepare.known_users(train), "user_id", "left_anti")
    vectors = cut_lineage(new_users.user_vectors(items, new, settings.rank, settings.reg_param))  # read several times
    return top_items(vectors, items, K)


def recommendations_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 ALS recommendations with each movie's title and genres."""
    recs = als.recommend_all_users(fitted_als(spark, folder), n=K)
    catalogue = tables.movies(spark, folder).select("item_id", "title", "genres")
    return recs.join(catalogue, "item_id", "left").select(
        "user_id", "rank", "item_id", "score", "title", "genres"
    )


def evaluate_als(
    model, train: DataFrame, test: DataFrame, k: int = K, threshold: float = THRESHOLD, lists: DataFrame | None = None
) -> DataFrame:
    """RMSE, MAE, precision, recall and NDCG at ``k`` of one model, in one row.

    ``lists`` are the model's top-``k`` lists, if they are at hand.
    """
    errors = metrics.rating_errors(als.predict(model, test)).select("rmse", "mae")
    lists = als.recommend_all_users(model, n=k) if lists is None else lists
    ranking = metrics.ranking_summary(metrics.per_user_ranking_metrics(lists, test, k, threshold), k)
    return errors.crossJoin(ranking)  # one row each


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """All five metrics of the fitted ALS model."""
    train, test = usable_time_sides(spark, folder)
    return evaluate_als(fitted_als(spark, folder), train, test)


def als_clipped_errors(spark: SparkSession, folder: str) -> DataFrame:
    """ALS errors before and after clipping to the rating scale."""
    return als.clipped_errors(als_predict(spark, folder))


def als_mean_fallback_errors(spark: SparkSession, folder: str) -> DataFrame:
    """ALS on every test row, the train mean where a user or item has no factors."""
    train, test = usable_time_sides(spark, folder)
    return als.mean_fallback_errors(fitted_als(spark, folder), train, test)


def save_als_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted ALS model and read its factors back."""
    path = f"{run_folder(spark, folder)}/als_model"
    als.save_model(fitted_als(spark, folder), path)
    return als.factors(als.load_model(path))


def load_als_model(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the saved ALS model from its folder and list its factors."""
    path = f"{run_folder(spark, folder)}/als_model_for_loading"
    als.save_model(fitted_als(spark, folder), path)
    return als.factors(als.load_model(path))


def rescore_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the time-mode test side again with the model read back from its folder."""
    path = f"{run_folder(spark, folder)}/als_model_for_rescoring"
    als.save_model(fitted_als(spark, folder), path)
    loaded = als.load_model(path)
    split = prepare.prepare_splits(tables.ratings(spark, folder), mode="time")
    test = split.filter(F.col("side") == "test").drop("side")
    return als.predict(loaded, test).select("user_id", "item_id", "rating", "prediction")


def publish_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 lists of every ALS user, written as nested Parquet and JSON lines.

    The lists are worked out once; the JSON lines and the returned rows come from the
    Parquet output.
    """
    out = run_folder(spark, folder)
    recs = als.recommend_all_users(fitted_als(spark, folder), n=K)
    sinks.write_recs_parquet(recs, f"{out}/recommendations_parquet")
    published = sinks.read_ranked_recs(spark, f"{out}/recommendations_parquet")
    sinks.write_recs_jsonl(published, f"{out}/recommendations_jsonl")
    return published


RMSE_TARGET, PRECISION_TARGET = 0.85, 0.35


def publish_checked_model(
    model, train: DataFrame, test: DataFrame, place: str, rmse_target: float = RMSE_TARGET, precision_target: float = PRECISION_TARGET
) -> DataFrame:
    """Replace the model and top-10 lists published at ``place`` if ``model`` meets both targets.

    The test RMSE must lie below its target and precision at 10 must reach its own; a missing
    figure meets none. Both outputs change together or not at all. Every decision is kept at
    ``place`` with its figures, and returned. ``published_model`` and ``published_lists`` read
    what is current.
    """
    spark = train.sparkSession
    lists = cut_lineage(als.recommend_all_users(model, n=K))  # scored and published
    figures = evaluate_als(model, train, test, lists=lists).first()
    met = [x is not None and ok for x, ok in ((figures.rmse, (figures.rmse or 0) < rmse_target), (figures.precision_at_k, (figures.precision_at_k or 0) >= precision_target))]
    if all(met):
        version = sinks.new_version(place)
        als.save_model(model, f"{version}/model")
        sinks.write_recs_parquet(lists, f"{version}/recommendations")
        sinks.make_current(spark, place, version)
    row = (figures.rmse, figures.precision_at_k, rmse_target, precision_target, all(met))
    schema = "rmse double, precision_at_k double, rmse_target double, precision_target double, published boolean"
    decision = spark.createDataFrame([row], schema)
    decision.withColumn("decided_at", F.current_timestamp()).write.mode("append").json(f"{place}/decisions")
    return decision


def published_model(spark: SparkSession, place: str):
    """The model that was last published at ``place``, or None."""
    known = sinks.versions(spark, place)
    return als.load_model(f"{known[-1]}/model") if known else None


def published_lists(spark: SparkSession, place: str) -> DataFrame | None:
    """The top-10 lists that were published along with ``published_model``, or None."""
    known = sinks.versions(spark, place)
    return sinks.read_ranked_recs(spark, f"{known[-1]}/recommendations") if known else None


def publish_if_on_target(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Check the fitted ALS model against the quality targets and publish it if it meets them.

    ``place`` is where models are published; by default a folder that belongs to the tables.
    """
    train, test = usable_time_sides(spark, folder)
    place = place or f"{tables_folder(spark, folder)}/checked_model"
    return publish_checked_model(fitted_als(spark, folder), train, test, place)


def yearly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of ALS and of the mean for each year from 2018 on, each fitted on all earlier ratings."""
    return backtest.yearly_backtest(tables.ratings(spark, folder))


def genre_fallback_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions from similar genres for the test rows that factor models cannot score."""
    train, test = usable_time_sides(spark, folder)
    return genre_fallback.predict_from_genres(train, test, tables.movies(spark, folder))


def als_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """18-setting ALS grid on the time split; the best model is kept and results written."""
    train, valid = usable_time_sides(spark, folder)
    best, results = tuning.grid_search(train, valid)
    out = run_folder(spark, folder)
    als.save_model(best, f"{out}/als_grid_best_model")
    sinks.write_report(results, f"{out}/als_grid_results")
    return results


def als_sensitivity_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """One-parameter ALS sweeps on the default preparation; results written by sweep."""
    split = prepare.usable_rows(prepare.prepare_splits(tables.ratings(spark, folder)))
    train = split.filter(F.col("side") == "train").drop("side")
    test = split.filter(F.col("side") == "test").drop("side")
    results = tuning.sensitivity_sweep(train, test)
    grouped = results.groupBy("param").agg(
        F.array_sort(F.collect_list(F.struct("value", "rmse"))).alias("results")
    )
    sinks.write_report(grouped, f"{run_folder(spark, folder)}/als_sensitivity")
    return results


def biased_mf_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Global mean, biases and 50 factors of the biased factorisation model."""
    return biased_mf.parameters(fitted_biased_mf(spark, folder))


def biased_mf_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped biased-factorisation errors over every test row."""
    _, test = usable_time_sides(spark, folder)
    return biased_mf.evaluate(fitted_biased_mf(spark, folder), test)
