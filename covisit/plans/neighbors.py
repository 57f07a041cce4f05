"""The item-neighbour job and the reports along its way.

Nightly job: tracker lines of a day range -> weighted, time-decayed user-item
scores (stored per day and reused) -> users with 2..20 items -> item-to-item
cosine (exact, or DIMSUM-sampled) -> neighbour lists published as gzip JSON.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from covisit import session as S
from covisit.operators import events as ev
from covisit.operators import scoring as sc
from covisit.operators import similarity as sim
from covisit.operators.activity import activity_cells, sessions_of_cells
from covisit.plans import refresh as rf
from covisit.schemas import DAILY_USER_MATRIX, NEIGHBOR_LISTS, USER_MATRIX
from covisit.sources import sinks
from covisit.sources.tables import day_range, filed_days, in_range, read_event_lines, resolve_as_of

log = logging.getLogger(__name__)

# Defaults of the nightly run: day offsets, event weights, daily decay rate,
# user size limits, DIMSUM threshold and sampling seed.
DAYS_INIT, DAYS_END = 7, 3
W_BROWSE, W_PURCHASE, DECAY = 0.5, 6.0, 0.03
MIN_ITEMS, MAX_ITEMS = 2, 20
THRESHOLD, SEED = 0.1, 42


# ----------------------------------------------------------------- the job

def publish_neighbors(spark: SparkSession, matrix: DataFrame, neighbor_out: str, threshold: float | None = None,
                      seed: int = SEED, users_matrix_out: str | None = None, min_items: int = MIN_ITEMS,
                      max_items: int = MAX_ITEMS) -> DataFrame:
    """Write the neighbour lists of a merged user-item matrix and, if wanted, the
    vectors of its kept users. Returns the lists, read back from ``neighbor_out``."""
    kept = sc.keep_active_users(matrix, min_items, max_items)
    if users_matrix_out:
        # Two outputs read the kept matrix; a reliable checkpoint in the shared
        # folder computes it once and cuts the lineage back to the store.
        S.shared_dir(spark)
        kept = kept.checkpoint()
        sinks.write_json_gz(sc.nest_vectors(kept), users_matrix_out)
    norms = None
    if threshold is not None and threshold > sim.EXACT_THRESHOLD:
        # The sampling statistics need the item count before any entry is
        # sampled; a checkpoint of the per-item norms (one row per item)
        # serves both the count and the join without rebuilding the matrix.
        S.shared_dir(spark)
        norms = sim.item_norms(kept).checkpoint()
    pairs = sim.similarity(kept, threshold, seed, norms)
    lists = sim.neighbor_lists(sim.directed_pairs(pairs))
    obs = Observation("neighbor_lists")
    sinks.write_json_gz(lists.observe(obs, F.count(F.lit(1)).alias("items"),
                                      F.sum(F.size("similarity_items")).alias("entries")),
                        neighbor_out)
    log.info("published neighbour lists: %s", obs.get)
    return spark.read.schema(NEIGHBOR_LISTS).json(neighbor_out)


def run_item_neighbors(spark: SparkSession, lines: DataFrame, store: str, neighbor_out: str,
                       as_of=None, days_init: int = DAYS_INIT, days_end: int = DAYS_END,
                       force: str = "no", w_browse: float = W_BROWSE,
                       w_purchase: float = W_PURCHASE, decay: float = DECAY,
                       threshold: float | None = None, seed: int = SEED,
                       users_matrix_out: str | None = None, min_items: int = MIN_ITEMS,
                       max_items: int = MAX_ITEMS) -> DataFrame:
    """Refresh the daily partials, compute neighbour lists and publish them.

    ``threshold`` None (or <= 1e-6) is exact cosine; otherwise DIMSUM sampling.
    Returns the published lists, read back from ``neighbor_out``.
    """
    present = filed_days(lines)
    as_of_ms = resolve_as_of(lines, as_of, present)
    rf.refresh_user_scores(spark, lines, store, as_of_ms, days_init, days_end, force, present)
    matrix = rf.scored_matrix_from_store(spark, store, as_of_ms, days_init, days_end,
                                         w_browse, w_purchase, decay)
    return publish_neighbors(spark, matrix, neighbor_out, threshold, seed, users_matrix_out, min_items, max_items)


def _run_job(spark: SparkSession, data_dir: str, threshold: float | None) -> DataFrame:
    run = S.new_run_dir(spark, "item-neighbors")
    return run_item_neighbors(spark, read_event_lines(spark, data_dir), f"{run}/partials",
                              f"{run}/neighbors", threshold=threshold,
                              users_matrix_out=f"{run}/users")


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact neighbour lists of the nightly job (runs the whole job)."""
    return _run_job(spark, data_dir, None)


def item_neighbors_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly job with DIMSUM sampling at threshold 0.1."""
    return _run_job(spark, data_dir, THRESHOLD)


# --------------------------------------------------------------- line reports

def _typed(spark: SparkSession, data_dir: str, keep_line: bool = False) -> DataFrame:
    return ev.typed_lines(read_event_lines(spark, data_dir), keep_line)


def parse_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that is exactly one JSON object, as typed fields."""
    return ev.parsed_events(_typed(spark, data_dir))


REASONS = ("not_json", "wrong_tracker", "no_user", "no_timestamp", "bad_timestamp")


def run_quarantine(spark: SparkSession, lines: DataFrame, out: str) -> dict[str, int]:
    """Write the lines the neighbour job cannot use, with their first failing
    check, as Parquet folders by day under ``out``; return (and log) the
    number of rejects per reason, counted while the files are written."""
    bad = ev.quarantine(ev.typed_lines(lines, keep_line=True))
    obs = Observation("quarantine")
    counted = bad.observe(obs, *[F.count(F.when(F.col("reason") == F.lit(r), 1)).alias(r)
                                 for r in REASONS])
    counted.write.mode("overwrite").partitionBy("dt").parquet(out)
    counts = {r: int(obs.get.get(r, 0)) for r in REASONS}
    log.info("quarantined lines per reason: %s", counts)
    return counts


def event_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the neighbour job cannot use, with the first reason; written to
    a quarantine folder by day and read back."""
    out = f"{S.new_run_dir(spark, 'quarantine')}/lines"
    run_quarantine(spark, read_event_lines(spark, data_dir), out)
    return spark.read.schema("line string, reason string, dt date").parquet(out).select("dt", "line", "reason")


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines passing the tracker, visitor and event-time checks, any type: dt, user, event_type,
    local_ms."""
    return ev.valid_events(_typed(spark, data_dir)).select("dt", "user", "event_type", "local_ms")


def view_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid product view with a group id: dt, user, item_key, local_ms."""
    return ev.view_interactions(ev.valid_events(_typed(spark, data_dir)))


def order_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of valid orders up to the first product without a group id: dt, user, order_id,
    position, item_key, local_ms."""
    return ev.order_interactions(ev.valid_events(_typed(spark, data_dir)))


def _scored(spark: SparkSession, data_dir: str, as_of=None, whole: bool = True,
            days_init: int = DAYS_INIT, days_end: int = DAYS_END) -> DataFrame:
    lines = read_event_lines(spark, data_dir)
    as_of_ms = resolve_as_of(lines, as_of)
    if not whole:
        lo, hi = day_range(as_of_ms, days_init, days_end)
        lines = in_range(lines, lo, hi)
    return ev.scored_interactions(ev.valid_events(ev.typed_lines(lines)), as_of_ms,
                                  W_BROWSE, W_PURCHASE, DECAY)


def scored_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-entry decayed scores over the whole table."""
    return _scored(spark, data_dir)


def daily_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour job's daily partial, summed per day, user and item."""
    return sc.daily_user_scores(_scored(spark, data_dir))


def daily_user_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily partial nested per (day, user), published as one gzip JSON
    folder per day."""
    daily = sc.daily_user_scores(_scored(spark, data_dir))
    entry = F.struct(F.col("item_key").alias("key"), F.col("score").cast("float").alias("score"))
    nested = daily.groupBy("dt", F.col("user").alias("user_id")).agg(
        F.sort_array(F.collect_list(entry)).alias("interacted_items"))
    out = S.new_run_dir(spark, "daily-user-matrix")
    sinks.write_json_gz(nested, out, partition_by=["dt"])
    return (spark.read.schema(DAILY_USER_MATRIX).json(out)
            .select("dt", "user_id", "interacted_items"))


def merged_matrix(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """(user, item_key, score) summed over the run's day range, all users."""
    return sc.merged_user_scores(_scored(spark, data_dir, as_of, whole=False))


def merged_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-item scores summed over the run's day range, all users: user, item_key, score."""
    return merged_matrix(spark, data_dir)


def kept_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged matrix of users with 2 to 20 items. Reports use it several
    times, so the sums are checkpointed and the lines parsed once."""
    S.shared_dir(spark)
    return sc.keep_active_users(merged_matrix(spark, data_dir).checkpoint(), MIN_ITEMS, MAX_ITEMS)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the merged range matrix with 2 to 20 distinct items: user, n_items."""
    return sc.active_users(merged_matrix(spark, data_dir), MIN_ITEMS, MAX_ITEMS)


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's merged scores as one nested vector (no size filter)."""
    return sc.nest_vectors(merged_matrix(spark, data_dir))


def merged_user_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's optional user matrix output: kept users' nested vectors,
    written as gzip JSON and read back."""
    out = S.new_run_dir(spark, "user-matrix")
    sinks.write_json_gz(sc.nest_vectors(kept_matrix(spark, data_dir)), out)
    return spark.read.schema(USER_MATRIX).json(out)


def item_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column norms of the kept matrix: item_key, norm, users."""
    return sim.item_norms(kept_matrix(spark, data_dir))


def oversampling_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DIMSUM factor for threshold 0.1 from the kept matrix: n_items, threshold, gamma."""
    return sim.oversampling_factor(kept_matrix(spark, data_dir), THRESHOLD)


def item_sampling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item of the kept matrix: item_key, norm, p, q, n_items (threshold 0.1)."""
    return sim.sampling_stats(kept_matrix(spark, data_dir), THRESHOLD).select(
        "item_key", "norm", "p", "q", "n_items")


def sampled_scaled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded DIMSUM sample of the kept matrix: user, item_key, scaled."""
    return sim.sampled_entries(kept_matrix(spark, data_dir), THRESHOLD, SEED)


def item_pair_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs sharing a kept user: item_a, item_b, users, dot."""
    return sim.pair_products(kept_matrix(spark, data_dir))


def item_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cosine of item pairs sharing a kept user: item_a, item_b, cosine."""
    return sim.cosine_pairs(kept_matrix(spark, data_dir))


def item_cosine_pairs_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """DIMSUM estimate of the pair cosines at threshold 0.1: item_a, item_b, estimate."""
    return sim.cosine_pairs_sampled(kept_matrix(spark, data_dir), THRESHOLD, SEED)


def directed_neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both directions of every exact pair: item_key, neighbor_key, score."""
    return sim.directed_pairs(sim.cosine_pairs(kept_matrix(spark, data_dir)), "cosine")


def similarity_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled against exact scores for pairs whose exact cosine reaches 0.1."""
    kept = kept_matrix(spark, data_dir)
    return sim.similarity_error(sim.similarity(kept, None), sim.similarity(kept, THRESHOLD, SEED),
                                THRESHOLD)


# Thresholds compared by the pair-savings report.
SAVINGS_THRESHOLDS = (0.1, 0.2, 0.5, 0.9)


def sampling_pair_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair rows emitted and distinct pairs for exact and sampled similarity at
    several thresholds; ``saving`` is the share of pair rows sampling avoids."""
    kept = kept_matrix(spark, data_dir)
    return sim.pair_savings(kept, SAVINGS_THRESHOLDS, SEED)


# ----------------------------------------------------------- incremental days

def refresh_user_score_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh run from an empty store over the default range."""
    lines = read_event_lines(spark, data_dir)
    store = f"{S.new_run_dir(spark, 'user-score-partials')}/partials"
    return rf.refresh_user_scores(spark, lines, store, resolve_as_of(lines), DAYS_INIT, DAYS_END)


def populated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of a freshly refreshed store that hold at least one entry."""
    from covisit.sources import partials
    lines = read_event_lines(spark, data_dir)
    store = f"{S.new_run_dir(spark, 'populated-days')}/partials"
    rf.refresh_user_scores(spark, lines, store, resolve_as_of(lines), DAYS_INIT, DAYS_END)
    return partials.populated_days(spark, store, "user")


# ------------------------------------------------------------ activity

def visitor_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's valid events split into sessions at 30-minute gaps."""
    valid = ev.valid_events(_typed(spark, data_dir))
    item = F.when(F.col("event_type") == F.lit("productview"), F.col("view_item"))
    cells = activity_cells(valid.select("user", F.col("local_ms").alias("ts_ms"), item.alias("item")))
    # Sessions read the cells three times; the checkpoint keeps it to one parse.
    S.shared_dir(spark)
    return sessions_of_cells(cells.checkpoint())


def item_view_conversion(spark: SparkSession, data_dir: str, as_of=None,
                         days_init: int = DAYS_INIT, days_end: int = DAYS_END) -> DataFrame:
    """Per item over the run's day range, from the interactions the neighbour
    job scores: views, viewers, order lines, buyers, converted (viewers who
    also ordered it) and conversion = converted / viewers.

    Counts are first taken per (item, user), so a visitor with a huge share
    of the events costs one row per item it touched."""
    lines = read_event_lines(spark, data_dir)
    lo, hi = day_range(resolve_as_of(lines, as_of), days_init, days_end)
    inter = ev.interactions(ev.valid_events(ev.typed_lines(in_range(lines, lo, hi))))
    is_view = (F.col("event_type") == F.lit("productview")).cast("bigint")
    per_user = inter.groupBy("item_key", "user").agg(
        F.sum(is_view).alias("views"), F.sum(1 - is_view).alias("order_lines"))
    viewed = F.col("views") > 0
    ordered = F.col("order_lines") > 0
    return (per_user.groupBy("item_key").agg(
        F.sum("views").alias("views"),
        F.count(F.when(viewed, 1)).alias("viewers"),
        F.sum("order_lines").alias("order_lines"),
        F.count(F.when(ordered, 1)).alias("buyers"),
        F.count(F.when(viewed & ordered, 1)).alias("converted"))
        .withColumn("conversion", F.when(F.col("viewers") > 0,
                                         F.col("converted") / F.col("viewers"))))
