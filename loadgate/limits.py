"""Pass/fail thresholds for labels and runs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class GateLimits:
    """Thresholds for the performance gate.

    Attributes:
        codes: Response codes that count as server errors, matched as exact strings.
        min_deviation_pct: Minimum latency deviation for a label to pass.
        max_error_pct: Maximum overall error rate for a run to pass, from 0 to 100.
        max_5xx: Maximum number of server errors for a run to pass.
    """

    codes: tuple[str, ...] = ("500", "501", "502", "503")
    min_deviation_pct: float = -10.0
    max_error_pct: float = 1.0
    max_5xx: int = 1

    def __post_init__(self) -> None:
        codes = self.codes
        if not isinstance(codes, tuple) or not all(
            isinstance(code, str) for code in codes
        ):
            raise TypeError(f"codes must be a tuple of strings, got {codes!r}")
        if not codes or len(set(codes)) < len(codes):
            raise ValueError(
                f"codes must name at least one code, each once, got {codes!r}"
            )
        if self.max_error_pct < 0 or self.max_5xx < 0:
            raise ValueError("error limits cannot be negative")


DEFAULT_LIMITS = GateLimits()
