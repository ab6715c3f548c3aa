"""Unsupervised anomaly detection that compares each user's daily activity with their peers'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.functions.sets import set_fingerprint
from reticent.operators.execution import checkpoint
from reticent.operators.joins import null_safe_join, union_by_name
from reticent.operators.ordering import first_row_per_group, with_row_number

MIN_PEERS = 5

# Aggregates computed per user and day.
COUNT_EXPRS = {
    "n_requests": "count(1)",
    "n_refused": "count_if(decision <> 'allowed')",
    "n_sensitive": "count_if(reads_secrets)",
    "n_wildcard": "count_if(reads_everything)",
    "n_at_night": "count_if(at_night)",
    "rows_asked": "sum(double(greatest(est_rows, 0)))",
}

# Signals compared with peers. Only one scales with request count, so a busy service account is not
# an outlier on all of them. Ratios are smoothed so a single unusual request does not raise an alert.
SIGNALS = {
    "volume": "log1p(n_requests)",
    "refusals": "n_refused / (n_requests + 4)",
    "secrets": "n_sensitive / (n_requests + 4)",
    "wildcards": "n_wildcard / (n_requests + 4)",
    "night_work": "n_at_night / (n_requests + 4)",
    "bulk": "log1p(rows_asked / n_requests)",
}

# Added to each variance, since a uniform peer group has zero variance.
_VARIANCE_FLOOR = 0.005

_PEER_GROUP_KEYS = ["peer_basis", "peer_role", "role_set"]
_MOMENT_COLUMNS = [
    "n_days",
    *(f"{stat}_{signal}" for signal in SIGNALS for stat in ("sum", "squares")),
]


def daily_activity(requests: DataFrame) -> DataFrame:
    """Aggregate `COUNT_EXPRS` per principal and UTC day from request features and `decision`."""
    return requests.groupBy("principal", F.expr("date(clock) AS request_date")).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in COUNT_EXPRS.items())
    )


def _peer_groups(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each user's candidate peer groups: same roles, one shared role and all users."""
    roles = memberships.filter("depth > 0")
    role_sets = roles.groupBy("principal").agg(
        set_fingerprint("holder").alias("role_set")
    )
    return union_by_name(
        role_sets.selectExpr("*", "'same_roles' AS peer_basis", "0 AS looseness"),
        roles.selectExpr(
            "principal",
            "holder AS peer_role",
            "'shared_role' AS peer_basis",
            "1 AS looseness",
        ),
        users.selectExpr("principal", "'all_users' AS peer_basis", "2 AS looseness"),
    )


def _peer_moments(
    activity: DataFrame, memberships: DataFrame, min_peers: int
) -> DataFrame:
    """Compute daily signal moments for each user's most specific peer group of sufficient size.

    Group moments are the sums of the members' moments. The user's own contribution is subtracted
    so that persistently anomalous behavior does not skew their baseline.
    """
    user_moments = checkpoint(
        activity.groupBy("principal").agg(
            F.expr("count(1) AS n_days"),
            *(
                F.expr(f"sum({expr}) AS sum_{signal}")
                for signal, expr in SIGNALS.items()
            ),
            *(
                F.expr(f"sum(pow({expr}, 2)) AS squares_{signal}")
                for signal, expr in SIGNALS.items()
            ),
        )
    )
    members = checkpoint(
        user_moments.join(_peer_groups(user_moments, memberships), "principal")
    )
    group_moments = members.groupBy(*_PEER_GROUP_KEYS).agg(
        F.expr("count(1) - 1 AS n_peers"),
        *(F.expr(f"sum({m}) AS all_{m}") for m in _MOMENT_COLUMNS),
    )
    eligible_groups = group_moments.filter(
        f"n_peers >= {min_peers} OR peer_basis = 'all_users'"
    )
    candidates = null_safe_join(members, eligible_groups, _PEER_GROUP_KEYS).selectExpr(
        "principal",
        "looseness",
        "n_peers",
        "peer_basis",
        "peer_role",
        *(f"all_{moment} - {moment} AS {moment}" for moment in _MOMENT_COLUMNS),
    )
    return first_row_per_group(
        candidates, ["principal"], ["looseness", "n_peers", "peer_role"]
    )


def _positive_z_score(signal: str) -> str:
    """Build the SQL expression for a signal's z-score against the peer group, floored at 0."""
    mean = f"try_divide(sum_{signal}, n_days)"
    variance = (
        f"try_divide(squares_{signal}, n_days) - pow({mean}, 2) + {_VARIANCE_FLOOR}"
    )
    return f"greatest(({SIGNALS[signal]} - {mean}) / sqrt({variance}), 0)"


def rank_anomalous_days(
    activity: DataFrame, memberships: DataFrame, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Score and rank each row of `daily_activity`, most anomalous first.

    Z-scores are log-scaled before summing, so a day that is anomalous on several signals outranks
    one that is extreme on a single signal. `main_signal` is the signal with the highest z-score.
    """
    activity = checkpoint(activity)
    z_scores = activity.join(
        _peer_moments(activity, memberships, min_peers), "principal"
    ).selectExpr(
        "*", *(f"{_positive_z_score(signal)} AS excess_{signal}" for signal in SIGNALS)
    )
    score_expr = " + ".join(f"log1p(pow(excess_{signal}, 2))" for signal in SIGNALS)
    signal_structs = ", ".join(
        f"struct(excess_{s} AS excess, '{s}' AS signal)" for s in SIGNALS
    )
    scored = z_scores.selectExpr(
        "principal",
        "request_date",
        # Round to six decimals so floating-point summation order does not break ties.
        f"round({score_expr}, 6) AS score",
        f"if(score > 0, greatest({signal_structs}).signal, NULL) AS main_signal",
        "peer_basis",
        "peer_role",
        "n_peers",
        *COUNT_EXPRS,
    )
    order_by = [F.desc("score"), "principal", "request_date"]
    return with_row_number(scored, [], order_by, "anomaly_rank").select(
        "anomaly_rank", *scored.columns
    )
