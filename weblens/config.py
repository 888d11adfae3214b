"""Pipeline settings, one frozen object passed to every stage."""

from __future__ import annotations

from dataclasses import dataclass

# Funnel steps of the shop, in order: home, products, cart, checkout.
DEFAULT_FUNNEL_STEPS = ("/", "/productos", "/carrito", "/checkout")

# Row labels of the funnel table, one per step after the session total.
DEFAULT_FUNNEL_LABELS = (
    "Sesiones",
    "→ con '/'",
    "→ luego '/productos'",
    "→ luego '/carrito'",
    "→ luego '/checkout' (compra)",
)

# Devices accepted after normalization.
DEFAULT_DEVICES = ("mobile", "desktop", "tablet")

# Referrer values kept as they are; any other referrer becomes a path.
DEFAULT_REFERRER_SOURCES = ("direct", "google", "facebook")

# Referrer value that means "unknown" and is treated as missing.
REFERRER_NOT_SET = "(not set)"

# Fields every clean event needs, in the order they are checked.
REQUIRED_FIELDS = ("ts", "user_id", "path", "referrer", "device")


@dataclass(frozen=True)
class PipelineConfig:
    """Settings of the web-log pipeline.

    session_timeout_min: a gap strictly longer than this starts a new session.
    funnel_steps: ordered paths of the purchase funnel.
    slice_rows: about how many rows of one user's day a task sorts while
        sessionizing; a longer day is cut into time slices.
    dedup_keep: "last" or "first" landed line wins among equal events.
    top_k: size of the top-paths tables.
    reject_absolute_urls: treat paths and referrers that were absolute URLs
        (``scheme://``) as missing.
    """

    session_timeout_min: float = 30.0
    funnel_steps: tuple[str, ...] = DEFAULT_FUNNEL_STEPS
    funnel_labels: tuple[str, ...] = DEFAULT_FUNNEL_LABELS
    devices: tuple[str, ...] = DEFAULT_DEVICES
    referrer_sources: tuple[str, ...] = DEFAULT_REFERRER_SOURCES
    required_fields: tuple[str, ...] = REQUIRED_FIELDS
    slice_rows: int = 200_000
    dedup_keep: str = "last"
    top_k: int = 10
    reject_absolute_urls: bool = False
    split_at_midnight: bool = True

    def __post_init__(self):
        if len(self.funnel_steps) < 2:
            raise ValueError("a funnel needs at least two steps")
        if len(self.funnel_labels) != len(self.funnel_steps) + 1:
            raise ValueError("funnel_labels needs one label per step plus the total")
        if self.dedup_keep not in ("last", "first"):
            raise ValueError("dedup_keep must be 'last' or 'first'")
        if self.slice_rows <= 0:
            raise ValueError("slice_rows must be positive")
