"""Settings shared by the jobs, with the service's documented values as defaults."""

from __future__ import annotations

from dataclasses import dataclass

# The seven interaction types the event producer emits.
KNOWN_EVENT_TYPES = ("view", "scroll", "like", "search", "comment", "purchase", "bookmark")

# Counter flags: column name and the exact, case-sensitive event type it counts.
EVENT_FLAGS = (("is_view", "view"), ("is_purchase", "purchase"), ("is_like", "like"))

# Relevance grade of an interaction; every other type grades 0.
RELEVANCE_GRADES = (("purchase", 3), ("like", 2), ("view", 1))

# Streaming feature job: tumbling window and tolerated disorder.
FEATURE_WINDOW = "5 minutes"
WATERMARK_DELAY = "10 minutes"
WATERMARK_SECONDS = 600

# Feature views live for one day.
FEATURE_TTL_SECONDS = 86_400

# Id embedding tables of the towers.
USER_ID_BUCKETS = 10_000
ITEM_ID_BUCKETS = 50_000

# Request rules of the recommend service.
DEFAULT_TOP_K = 10
TOP_K_RANGE = (1, 100)
DEFAULT_CANDIDATES = 100
CANDIDATES_RANGE = (10, 1000)

EMBEDDING_DIM = 128
CURRENT_MODEL_VERSION = "tt_v2"

# Tower layout: feature inputs and the hidden width of the feature branch.
USER_FEATURE_DIM = 20
USER_HIDDEN_DIM = 64
ITEM_FEATURE_DIM = 50
ITEM_HIDDEN_DIM = 128

INFONCE_TEMPERATURE = 0.1
FRESHNESS_HALF_LIFE_HOURS = 6.0

# Visits end after this much inactivity.
SESSION_GAP_SECONDS = 1_800


@dataclass(frozen=True)
class RankerParams:
    """Boosted-tree ranker settings. Objective ``pairwise`` counts all misordered pairs
    alike; ``ndcg`` weighs each by what swapping its rows would change."""

    objective: str = "pairwise"
    rounds: int = 20
    max_depth: int = 6
    learning_rate: float = 0.1
    max_bins: int = 64
    min_hessian: float = 1e-6
    # L2 penalty on leaf values and least Hessian sum per child, as in common
    # gradient-boosting defaults.
    leaf_l2: float = 1.0
    min_child_hessian: float = 1.0
    # The first tree rises by base_margin per unit of similarity, so the others learn
    # corrections to retrieval order.
    base_margin: float = 10.0
    # Scores are checkpointed to the shared folder every this many rounds and
    # persisted in between, so lineage (and recomputation after a lost executor)
    # never spans more rounds than this.
    checkpoint_every: int = 5
    seed: int = 7


# Weights of pairs are shares of one request's NDCG, so sums of Hessians are smaller by
# two orders of magnitude than with the pairwise objective, and the penalties follow.
NDCG_RANKER = RankerParams(objective="ndcg", leaf_l2=0.01, min_child_hessian=0.01, min_hessian=1e-8)


@dataclass(frozen=True)
class FeatureView:
    """An entity key bound to a feature table, its time column and time to live."""

    name: str
    key: str
    features: tuple[str, ...]
    time_column: str = "event_timestamp"
    ttl_seconds: int = FEATURE_TTL_SECONDS


USER_COUNTERS = ("total_events_5m", "total_views_5m", "total_purchases_5m", "total_likes_5m")
ITEM_COUNTERS = tuple("item_" + c for c in USER_COUNTERS)

USER_STATS = FeatureView("user_stats", "user_id", USER_COUNTERS)
ITEM_STATS = FeatureView("item_stats", "item_id", ITEM_COUNTERS)
