"""Ranking jobs: candidate features, labelled training sets, the ranker, and
batch recommendations over the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfold.config import CURRENT_MODEL_VERSION, TOP_K_RANGE, RankerParams
from rankfold.operators import ranking
from rankfold.operators.ranker import PairwiseRanker, train_pairwise_ranker
from rankfold.operators.recommend import attach_lists, nest_lists, recommend_by_similarity, request_candidates, require_items
from rankfold.plans.catalog_jobs import accepted_requests, current_item_vectors, current_user_vectors, validated_requests
from rankfold.plans.event_jobs import decoded_events
from rankfold.session import table_dir
from rankfold.sources.tables import VersionedTable, commit_table, input_fingerprint

RANK_FEATURE_COLUMNS = ["request_id", "item_id", "retrieval_rank", "user_ctr", "item_ctr", "similarity", "time_decay"]
TRAIN_UNTIL = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)
EVAL_UNTIL = dt.datetime(2024, 3, 17, tzinfo=dt.timezone.utc)


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted request's first ``candidates_to_fetch`` items by similarity."""
    reqs = accepted_requests(spark, data_dir)
    users = current_user_vectors(spark, data_dir).select("user_id", "embedding")
    items = current_item_vectors(spark, data_dir).select("item_id", "embedding")
    return request_candidates(reqs, users, items, F.col("candidates_to_fetch"))


def featured_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with their features. They are landed first, as the features read
    them several times and the search should run once."""
    found = commit_table(candidates(spark, data_dir), table_dir(spark, "request_candidates"))
    return ranking.rank_features(found, decoded_events(spark, data_dir))


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """User CTR, item CTR, similarity and freshness of every retrieved candidate,
    as of its request time."""
    return featured_candidates(spark, data_dir).select(*RANK_FEATURE_COLUMNS)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.next_day_labels(featured_candidates(spark, data_dir), decoded_events(spark, data_dir))


def ranking_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with features and the grade of what the user did next, landed
    as the ``ranking_set`` table."""
    return _training_set_with_time(spark, data_dir).select(*RANK_FEATURE_COLUMNS, "label")


def _training_set_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_table(labelled_rows(spark, data_dir), table_dir(spark, "ranking_set"))


def ranking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, relevant rows and ordered pairs per request."""
    return ranking.ranking_groups(labelled_rows(spark, data_dir).select("request_id", "label"))


def similarity_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG of retrieval order per request: the baseline a ranker must beat."""
    return ranking.ndcg(labelled_rows(spark, data_dir), [F.col("retrieval_rank")])


def ranker_first_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round pairwise gradients and Hessians with all scores zero."""
    rows = labelled_rows(spark, data_dir).select("request_id", "item_id", "label")
    return ranking.first_round_gradients(rows)


def _split(rows: DataFrame, until: dt.datetime = TRAIN_UNTIL) -> tuple[DataFrame, DataFrame]:
    train = rows.where(F.col("received_at") < F.lit(until))
    evaluation = rows.where((F.col("received_at") >= F.lit(TRAIN_UNTIL)) & (F.col("received_at") < F.lit(EVAL_UNTIL)))
    return train, evaluation


def _model_ndcg(scored: DataFrame) -> DataFrame:
    return ranking.ndcg(scored, [F.desc("score"), F.col("retrieval_rank")], out="ndcg_model")


RANKER_INPUTS = ["event_messages", "recommend_requests", "item_vectors", "user_vectors"]


def ranker_root(spark: SparkSession, data_dir: str, params: RankerParams, until: dt.datetime = TRAIN_UNTIL) -> str:
    """Saved rankers live under a folder keyed by their inputs and settings."""
    key = input_fingerprint(spark, data_dir, RANKER_INPUTS, f"{params!r}|{until.isoformat()}")
    return f"{table_dir(spark, 'ranker')}/inputs={key}"


def fit_ranker(
    spark: SparkSession, data_dir: str, params: RankerParams = RankerParams(), version: int | None = None,
    reuse: bool = False, rows: DataFrame | None = None, until: dt.datetime = TRAIN_UNTIL,
):
    """Train on requests received before ``until`` and save the model as ``version``,
    or as the next one.

    With ``reuse``, the latest version already trained on the same inputs and
    settings is loaded instead of training again. Returns the model, the training
    and evaluation rows and the model folder. ``rows`` is an already landed training
    set; without it one is made.
    """
    rows = _training_set_with_time(spark, data_dir) if rows is None else rows
    train, evaluation = _split(rows, until)
    root = ranker_root(spark, data_dir, params, until)
    saved = PairwiseRanker.versions(spark, root)
    if reuse and saved:
        return PairwiseRanker.load(spark, root), train, evaluation, root
    model = train_pairwise_ranker(train, params)
    model.save(root, version or max(saved, default=0) + 1)
    return model, train, evaluation, root


def train_ranker(spark: SparkSession, data_dir: str, params: RankerParams = RankerParams()) -> DataFrame:
    """Fit the ranker on earlier requests and compare its NDCG with retrieval
    order on later ones; the mean training and evaluation NDCG are landed as the
    ``ranker_report`` table."""
    model, train, evaluation, _ = fit_ranker(spark, data_dir, params)
    per_request = _model_ndcg(model.score(evaluation)).join(
        ranking.ndcg(evaluation, [F.col("retrieval_rank")], out="ndcg_similarity"), "request_id"
    )
    train_ndcg = _model_ndcg(model.score(train)).join(
        ranking.ndcg(train, [F.col("retrieval_rank")], out="ndcg_similarity"), "request_id"
    )
    report = (
        train_ndcg.agg(F.avg("ndcg_model").alias("m"), F.avg("ndcg_similarity").alias("s"))
        .select(F.lit("train").alias("split"), "m", "s")
        .unionByName(
            per_request.agg(F.avg("ndcg_model").alias("m"), F.avg("ndcg_similarity").alias("s")).select(
                F.lit("evaluation").alias("split"), "m", "s"
            )
        )
        .withColumnsRenamed({"m": "mean_ndcg_model", "s": "mean_ndcg_similarity"})
    )
    commit_table(report, table_dir(spark, "ranker_report"))
    return per_request


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled candidate row scored by the trained ranker (raw score); a
    ranker already trained on the same inputs is reused."""
    rows = _training_set_with_time(spark, data_dir)
    model, _, _, _ = fit_ranker(spark, data_dir, reuse=True, rows=rows)
    return model.score(rows).select("request_id", "item_id", "retrieval_rank", "label", "score")


def ranker_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the evaluation rows before saving and after loading the saved
    model in a new session; the two must be equal."""
    model, _, evaluation, root = fit_ranker(spark, data_dir)
    before = model.score(evaluation, "score_saved").select("request_id", "item_id", "score_saved")
    fresh = spark.newSession()
    loaded = PairwiseRanker.load(fresh, root)
    _, fresh_evaluation = _split(VersionedTable(fresh, table_dir(spark, "ranking_set")).read())
    after = loaded.score(fresh_evaluation, "score_loaded").select(
        "request_id", "item_id", "score_loaded"
    )
    return before.join(after, ["request_id", "item_id"])


def recommend_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations by similarity for every accepted request, with no ranker.

    Rejected requests are landed with their reasons, and the responses are landed
    as the ``fallback_responses`` table. An empty item index is an error.
    """
    checked = validated_requests(spark, data_dir)
    commit_table(checked.where("NOT accepted"), table_dir(spark, "rejected_requests"))
    items = current_item_vectors(spark, data_dir).select("item_id", "embedding")
    require_items(items)
    users = current_user_vectors(spark, data_dir).select("user_id", "embedding")
    reqs = checked.where("accepted").select("request_id", "user_id", "received_at", "top_k", "candidates_to_fetch")
    responses = recommend_by_similarity(reqs, users, items)
    return commit_table(responses, table_dir(spark, "fallback_responses"))


def _responses_with_day(spark, data_dir) -> DataFrame:
    responses = recommend_fallback(spark, data_dir)
    times = accepted_requests(spark, data_dir).select("request_id", "received_at")
    return responses.join(times, "request_id")


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of the catalogue surfaced by fallback responses, and empty responses."""
    resp = _responses_with_day(spark, data_dir).withColumn("day", F.to_date("received_at"))
    n_items = current_item_vectors(spark, data_dir).count()
    per_day = resp.groupBy("day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum((F.size("recommendations") == 0).cast("long")).alias("empty_responses"),
    )
    listed = resp.select("day", F.explode("recommendations.item_id").alias("item_id")).distinct()
    distinct_items = listed.groupBy("day").agg(F.count(F.lit(1)).alias("distinct_items"))
    return per_day.join(distinct_items, "day", "left").select(
        "day",
        "responses",
        "empty_responses",
        F.coalesce(F.col("distinct_items"), F.lit(0)).cast("long").alias("distinct_items"),
        (F.coalesce(F.col("distinct_items"), F.lit(0)) / F.lit(max(n_items, 1))).alias("coverage"),
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of non-empty fallback responses whose user viewed, liked or
    bought a listed item within a day after the request."""
    from rankfold.operators.event_stats import window_stats

    resp = _responses_with_day(spark, data_dir).where(F.size("recommendations") > 0)
    listed = resp.select("request_id", "user_id", "received_at", F.explode("recommendations.item_id").alias("item_id"))
    ev = decoded_events(spark, data_dir).where(F.col("event_type").isin("view", "like", "purchase")).select(
        F.col("user_id").cast("long").alias("user_id"), F.col("item_id").cast("long").alias("item_id"), "timestamp"
    )
    acted = window_stats(
        listed, ev, ["user_id", "item_id"], "received_at", "timestamp", {"_one": F.lit(1)},
        {"_n": ("sum", "_one")}, 86_400, following=True,
    )
    hits = acted.groupBy("request_id").agg(F.max((F.col("_n") > 0).cast("int")).alias("_hit"))
    per = resp.select("request_id", F.to_date("received_at").alias("day")).join(hits, "request_id")
    return per.groupBy("day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("_hit").cast("long").alias("hits"),
    ).withColumn("hit_rate", F.col("hits") / F.col("responses"))


def ranked_responses(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """The best ``top_k`` scored candidates of every request, ties in retrieval order."""
    w = Window.partitionBy("request_id").orderBy(F.desc("rank_score"), "retrieval_rank")
    top = scored.join(requests.select("request_id", "top_k"), "request_id").withColumn("_pos", F.row_number().over(w))
    kept = top.where((F.col("_pos") <= F.col("top_k")) & (F.col("_pos") <= TOP_K_RANGE[1]))
    return attach_lists(requests, nest_lists(kept, ["request_id"], "_pos", "rank_score"), ["request_id"])


def recommend_for_requests(spark: SparkSession, data_dir: str, params: RankerParams = RankerParams()) -> DataFrame:
    """The two-stage recommend job over the request log.

    Rejected requests are landed with reasons. Users without a stored vector are
    embedded once, from their events before their first request, by a user tower that
    was fitted to the stored vectors (and stored by model version); each accepted
    request retrieves its ``candidates_to_fetch`` nearest items, gets the four
    rank features as of its time, is scored by the ranker trained on earlier
    requests (reused when one was already trained on the same inputs), and keeps
    its best ``top_k`` (ties in retrieval order). An empty item index is an error.
    """
    from rankfold.plans.alignment_jobs import embed_new_users
    from rankfold.plans.tower_jobs import requesting_users

    checked = validated_requests(spark, data_dir)
    commit_table(checked.where("NOT accepted"), table_dir(spark, "rejected_requests"))
    items = current_item_vectors(spark, data_dir).select("item_id", "embedding")
    require_items(items)
    reqs = checked.where("accepted").select("request_id", "user_id", "received_at", "top_k", "candidates_to_fetch")
    stored = current_user_vectors(spark, data_dir).select("user_id", "embedding")
    missing = requesting_users(spark, data_dir, first=True).join(stored, "user_id", "left_anti")
    own = f"{table_dir(spark, 'aligned_user_vectors')}/model={CURRENT_MODEL_VERSION}"
    users = stored.unionByName(commit_table(embed_new_users(spark, data_dir, missing), own))
    cands = request_candidates(reqs, users, items, F.col("candidates_to_fetch"))
    featured = ranking.rank_features(cands, decoded_events(spark, data_dir))
    model, _, _, _ = fit_ranker(spark, data_dir, params, reuse=True)
    responses = ranked_responses(reqs, model.score(featured, "rank_score"))
    return commit_table(responses, table_dir(spark, "ranked_responses"))
