"""DuckDB SQL for the queries that prepare a feature table for training."""

_FEATURES = [f"f{index}" for index in range(7)]

IMPUTED_INPUTS = f"""
SELECT customer_id, {", ".join(f"if({f} IS NULL OR isnan({f}), 0, {f}) AS {f}" for f in _FEATURES)}, churned,
       {" + ".join(f"({f} IS NULL OR isnan({f}))::INT" for f in _FEATURES)} AS filled
FROM model_inputs
"""

CLASS_WEIGHTS = """
SELECT customer_id, churned, count(*) OVER () / (2 * count(*) OVER (PARTITION BY churned)) AS balanced_weight,
       if(churned = 1, sum(1 - churned) OVER () / sum(churned) OVER (), 1) AS boost_weight
FROM model_inputs WHERE churned IN (0, 1)
"""

_SCALED_FEATURES = ", ".join(
    f"({f} - avg({f}) FILTER (is_training) OVER ()) "
    f"/ coalesce(nullif(stddev_pop({f}) FILTER (is_training) OVER (), 0), 1) AS {f}"
    for f in _FEATURES
)

STANDARDIZED_FEATURES = f"""
SELECT customer_id, is_training, {_SCALED_FEATURES}
FROM (SELECT *, coalesce(churned IN (0, 1), false) AS is_training FROM ({IMPUTED_INPUTS}))
"""
