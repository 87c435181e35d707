"""DuckDB SQL query for the error metrics of the group-mean price baselines."""

from dwellscope.plans.shared_sql import CORRECTED_LISTINGS, with_normalised_categories

_BASELINE_PREDICTIONS = ", ".join(
    f"IF({key} IS NULL, NULL, avg(price) OVER (PARTITION BY {key}))"
    for key in ("subzone", "planning_area", "property_type")
)

LOOKUP_ERRORS = f"""
WITH guessed AS (SELECT price, [{_BASELINE_PREDICTIONS}] AS guesses FROM {with_normalised_categories(CORRECTED_LISTINGS)}),
scored AS (
    SELECT predictor, price, list_append(guesses, list_avg(guesses))[place] AS guess
    FROM (VALUES ('subzone', 1), ('planning_area', 2), ('property_type', 3), ('ensemble', 4))
         p(predictor, place)
    LEFT JOIN guessed ON price > 0)
SELECT predictor, count(guess) AS row_count, sqrt(avg((guess - price) ^ 2)) AS rmse,
       avg(abs(guess - price)) AS mae,
       sqrt(avg(CASE WHEN guess > 0 THEN (ln(guess) - ln(price)) ^ 2 END)) AS log_rmse
FROM scored GROUP BY predictor
"""
