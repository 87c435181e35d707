"""Principal component analysis (PCA) on mean-centred, unscaled columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components in descending order of explained variance.

    ``loadings`` has one unit-length row per component, signed so that its largest-magnitude
    loading is positive.
    """

    columns: Sequence[str]
    row_count: int
    means: np.ndarray
    variance_shares: np.ndarray
    loadings: np.ndarray

    def score(self, component: int) -> Column:
        """Return each row's score on a zero-based component, or null if any input is null."""
        terms = zip(
            _centred(self.columns, self.means), self.loadings[component].tolist()
        )
        return expr(" + ".join(f"{offset} * {loading!r}D" for offset, loading in terms))


def fit_pca(df: DataFrame, columns: Sequence[str]) -> PrincipalComponents | None:
    """Fit PCA on rows with no nulls in ``columns``. Return ``None`` if they have no variance."""
    complete_rows = df.select(*columns).dropna()
    row_count, means, has_variance = complete_rows.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg(`{name}`)' for name in columns)})",
        " OR ".join(f"min(`{name}`) < max(`{name}`)" for name in columns),
    ).first()
    if not has_variance:
        return None

    # Centre first for numerical stability when means far exceed deviations (e.g. years).
    means = np.array(means)
    vectors = array_to_vector(expr(f"array({', '.join(_centred(columns, means))})"))
    model = PCA(k=len(columns), inputCol="vector").fit(
        complete_rows.select(vectors.alias("vector"))
    )
    loadings = model.pc.toArray().T
    largest = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
    )
    variance_shares = model.explainedVariance.toArray()
    return PrincipalComponents(
        columns, row_count, means, variance_shares, loadings * np.sign(largest)
    )


def _centred(columns: Sequence[str], means: np.ndarray) -> list[str]:
    return [
        f"(`{name}` - {mean!r}D)"
        for name, mean in zip(columns, means.tolist(), strict=True)
    ]
