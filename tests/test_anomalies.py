"""Session anomaly scores: correctness and shuffle/output volume."""

from __future__ import annotations

import math
import random
import uuid
from collections import Counter, defaultdict
from itertools import pairwise

from shoptrail.models.anomalies import score_session_anomalies
from shoptrail.operators.sessions import session_moves
from tests.builders import action, make_input_df
from tests.compare import assert_rows_equal
from tests.events import collect_task_metrics

KIND_FIELDS = {
    "click": {"click_category_id": 1},
    "search": {"search_keyword": "tea"},
    "other": {},
}


def expected_scores(sessions) -> list[tuple]:
    """Compute reference scores for sessions given as ordered lists of (second, page, kind) tuples."""
    features, weights = {}, defaultdict(Counter)
    for session_id, steps in sessions.items():
        features[session_id, "path"] = [(a[1], b[1]) for a, b in pairwise(steps)]
        features[session_id, "pace"] = [
            (0, (1 + b[0] - a[0]).bit_length()) for a, b in pairwise(steps)
        ]
        features[session_id, "action"] = [(0, kind) for *_, kind in steps]
    for (_, feature), observations in features.items():
        for context, outcome in observations:
            weights[feature, context][outcome] += 1 / len(observations)
    excess_surprisal, variance = {}, {}
    for key, counts in weights.items():
        probs = {outcome: weight / counts.total() for outcome, weight in counts.items()}
        entropy = -sum(prob * math.log(prob) for prob in probs.values())
        excess_surprisal[key] = {
            outcome: -math.log(prob) - entropy for outcome, prob in probs.items()
        }
        variance[key] = sum(
            prob * excess_surprisal[key][outcome] ** 2
            for outcome, prob in probs.items()
        )
    z_scores = defaultdict(list)
    for (session_id, feature), observations in features.items():
        stddev = math.sqrt(
            1 + sum(variance[feature, context] for context, _ in observations)
        )
        z_scores[session_id].append(
            sum(
                excess_surprisal[feature, context][outcome]
                for context, outcome in observations
            )
            / stddev
        )
    return [
        (
            session_id,
            len(steps),
            *z_scores[session_id],
            math.hypot(*z_scores[session_id]),
        )
        for session_id, steps in sessions.items()
    ]


def measure_shuffled_and_stored_bytes(spark, folder, workload) -> int:
    """Run the workload and return the total shuffle and output bytes written."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + task["Output Metrics"]["Bytes Written"]
        for tasks in collect_task_metrics(spark, folder, workload).values()
        for task in tasks
    )


def test_scoring_writes_less_than_twice_the_bytes_of_session_ordering(spark, tmp_path):
    rng = random.Random(0)
    sessions = {
        str(uuid.UUID(int=rng.getrandbits(128))): sorted(
            (10 * rng.randrange(60), rng.randrange(8), rng.choice(list(KIND_FIELDS)))
            for _ in range(rng.randint(1, 20))
        )
        for _ in range(3000)
    }
    rows = [
        action(session_id, *step[:2], **KIND_FIELDS[step[2]])
        for session_id, steps in sessions.items()
        for step in steps
    ]
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", 50)
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    actions_df = make_input_df(isolated_spark, rows)

    def score_and_verify():
        assert_rows_equal(
            score_session_anomalies(actions_df), expected_scores(sessions)
        )

    ordering_bytes = measure_shuffled_and_stored_bytes(
        spark, tmp_path / "ordering", session_moves(actions_df).collect
    )
    assert (
        measure_shuffled_and_stored_bytes(spark, tmp_path / "scoring", score_and_verify)
        < 2 * ordering_bytes
    )
