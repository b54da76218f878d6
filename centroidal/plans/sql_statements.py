"""Shared pieces of the DuckDB SQL that states what the jobs return.

The statements are tests of the Spark jobs, run by DuckDB over the same
tables registered as views under their own names. Each statement is a
top-level constant in the module of the job it describes.
"""

from __future__ import annotations

# Valid readings: exactly 8 elements, none null, NaN or infinite.
VALID_READINGS = """valid AS (
  SELECT * FROM readings
  WHERE features IS NOT NULL AND len(features) = 8
    AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))))"""

EUCLIDEAN = "sqrt(list_sum(list_transform(list_zip(v.features, c.centroid), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))"
MANHATTAN = "list_sum(list_transform(list_zip(v.features, c.centroid), lambda p: abs(p[1] - p[2])))"


def model_cte(name: str, model_id: str, step: int | None = None) -> str:
    """A saved model's centroids at a step (its last when None), copies once."""
    step_sql = f"(SELECT max(step) FROM models WHERE model_id = '{model_id}')" if step is None else str(step)
    return (
        f"{name} AS (SELECT DISTINCT cluster_id, centroid FROM models "
        f"WHERE model_id = '{model_id}' AND step = {step_sql})"
    )


def assigned_cte(name: str = "a", model: str = "m", distance: str = EUCLIDEAN) -> str:
    """Each valid reading with its nearest centroid, ties to the lowest id."""
    return (
        f"{name} AS (SELECT v.*, c.cluster_id, {distance} AS distance FROM valid v, {model} c "
        f"QUALIFY row_number() OVER (PARTITION BY v.point_id ORDER BY distance, c.cluster_id) = 1)"
    )


# One label per vector: the line with the largest line_order wins.
LATEST_LABELS = """lab AS (
  SELECT list_transform(features, lambda x: x + 0.0) AS key, arg_max(label, line_order) AS label,
         max(line_order) AS line_order
  FROM annotations GROUP BY 1)"""

LABELED = """labeled AS (
  SELECT a.point_id, a.cluster_id, a.distance, lab.label
  FROM a JOIN lab ON lab.key = list_transform(a.features, lambda x: x + 0.0))"""

MAJORITY = """cnt AS (SELECT cluster_id, label, count(*) AS n FROM labeled GROUP BY ALL),
maj AS (
  SELECT cluster_id, first(label ORDER BY n DESC, label) AS cluster_label,
         max(n) AS votes, sum(n)::BIGINT AS n
  FROM cnt GROUP BY ALL)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


SCORED = with_ctes(VALID_READINGS, model_cte("m", "press_states_k7"), assigned_cte())
SCORED_LABELED = with_ctes(VALID_READINGS, model_cte("m", "press_states_k7"), assigned_cte(), LATEST_LABELS, LABELED)
