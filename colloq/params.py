"""Parameters of a collocation run and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Defaults of a collocation run: absolute NPMI floor (inclusive), factor on the
# bucket's NPMI sum (inclusive), NPMI ceiling (exclusive), share of raw records
# sampled, pairs kept per bucket, and the seed of the keyed sample.
DEFAULT_MIN_NPMI = 0.5
DEFAULT_REL_MIN_NPMI = 0.2
DEFAULT_MAX_NPMI = 0.99999
DEFAULT_SAMPLE_RATE = 1.0
DEFAULT_TOP_N = 10
DEFAULT_SEED = 42


@dataclass(frozen=True)
class Thresholds:
    """The keep rule: npmi < max_npmi and (npmi >= min_npmi or npmi >= rel_min_npmi * S)."""

    min_npmi: float = DEFAULT_MIN_NPMI
    rel_min_npmi: float = DEFAULT_REL_MIN_NPMI
    max_npmi: float = DEFAULT_MAX_NPMI


@dataclass(frozen=True)
class RunParams:
    min_npmi: float = DEFAULT_MIN_NPMI
    rel_min_npmi: float = DEFAULT_REL_MIN_NPMI
    max_npmi: float = DEFAULT_MAX_NPMI
    sample_rate: float = DEFAULT_SAMPLE_RATE
    top_n: int = DEFAULT_TOP_N
    seed: int = DEFAULT_SEED

    @property
    def thresholds(self) -> Thresholds:
        return Thresholds(self.min_npmi, self.rel_min_npmi, self.max_npmi)

    def validate(self) -> None:
        if not 0.0 <= self.sample_rate <= 1.0:
            raise ValueError(f"sample_rate must lie in [0, 1], got {self.sample_rate}")
        if self.top_n < 0:
            raise ValueError(f"top_n must not be negative, got {self.top_n}")
