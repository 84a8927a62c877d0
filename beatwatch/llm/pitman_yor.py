"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process (Teh, 2006).

Predictions depend on the seating arrangement only through the table count of each dish, so only
those counts are sampled. Dishes are conditionally independent given one auxiliary variable per
restaurant, and all customers of a dish are resampled as one block.
"""

from dataclasses import dataclass

import numpy as np

# Maximum customer count for which the exact table-count distribution is tabulated.
_TABULATED = 256
_ROWS_PER_BATCH = 2**13


@dataclass(frozen=True)
class Restaurants:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    @classmethod
    def fitting(
        cls, singletons: float, doubletons: float, strength: float
    ) -> "Restaurants":
        """Fit the leave-one-out discount from the counts of dishes with one and two customers."""
        return cls((singletons + 1) / (singletons + 2 * doubletons + 2), strength)

    def own_mass(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalised probability of joining one of a dish's existing tables."""
        return customers - self.discount * tables

    def new_mass(self, total_tables: np.ndarray | float) -> np.ndarray:
        """Return the unnormalised probability of a new table, whose dish comes from the parent."""
        return self.strength + self.discount * total_tables

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return the predictive probability of a dish for the next customer."""
        mass = (
            self.own_mass(customers, tables) + self.new_mass(total_tables) * parent_prob
        )
        return mass / (self.strength + total_customers)

    def draw_openness(
        self, total_tables: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary variable that replaces ``new_mass`` when resampling table counts."""
        return self.discount * rng.standard_gamma(
            self.new_mass(total_tables) / self.discount
        )

    def reseat(
        self,
        customers: np.ndarray,
        weights: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the table count of each dish.

        ``weights`` is the auxiliary variable times each dish's probability in the parent. The
        probability of t tables for c customers is proportional to S(c, t) * weight ** t, where the
        generalised Stirling number S sums over all such seating arrangements.
        """
        weights = np.broadcast_to(
            np.maximum(weights, 1e-300, dtype=float), customers.shape
        )
        tables = np.minimum(customers, 1)
        log_stirling = self._log_stirling()
        for width in 2 ** np.arange(1, _TABULATED.bit_length()):
            bucket = np.flatnonzero((customers > width // 2) & (customers <= width))
            for start in range(0, len(bucket), _ROWS_PER_BATCH):
                batch = bucket[start : start + _ROWS_PER_BATCH]
                logits = log_stirling[1 : width + 1, customers[batch]]
                logits += np.arange(width)[:, None] * np.log(weights[batch])
                cum_mass = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
                tables[batch] += np.sum(
                    cum_mass < rng.random(len(batch)) * cum_mass[-1], axis=0
                )
        large_idx = np.flatnonzero(customers > _TABULATED)
        tables[large_idx] = self._reseat_crowded(
            customers[large_idx], weights[large_idx], rng
        )
        return tables

    def _log_stirling(self) -> np.ndarray:
        """Return the log generalised Stirling numbers, indexed by ``[tables, customers]``."""
        logs = np.full((_TABULATED + 1, _TABULATED + 1), -np.inf)
        logs[0, 0] = 0
        for n in range(_TABULATED):
            occupied = slice(1, n + 1)
            log_join_mass = logs[n, occupied] + np.log(
                self.own_mass(n, np.r_[occupied])
            )
            logs[n + 1, 1:] = logs[n, :-1]
            logs[n + 1, occupied] = np.logaddexp(logs[n + 1, occupied], log_join_mass)
        return logs.T.copy()

    def _reseat_crowded(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts from a binomial matched to the saddle-point mean and variance.

        The saddle point z solves weight * z * (1 - z) ** (discount - 1) = customers - 1.
        """
        n_others = customers - 1
        log_odds = np.zeros(len(customers))
        for step in 512 / 2 ** np.arange(40):
            log_z = -np.logaddexp(0, -log_odds)
            log1m_z = -np.logaddexp(0, log_odds)
            above_root = log_z + (self.discount - 1) * log1m_z > np.log(
                n_others
            ) - np.log(weights)
            log_odds += np.where(above_root, -step, step)
        z, one_minus_z = np.exp(log_z), np.exp(log1m_z)
        mean = np.minimum(
            weights * -np.expm1(self.discount * log1m_z) / self.discount, n_others
        )
        variance_deficit = (
            n_others * one_minus_z / (one_minus_z + z * (1 - self.discount))
        )
        trials = np.ceil(mean / np.clip(variance_deficit / mean, 1e-4, 1))
        return 1 + np.minimum(
            rng.binomial(trials.astype(np.int64), mean / trials), n_others
        )
