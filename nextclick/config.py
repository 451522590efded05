"""Business rules for interpreting click logs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

TOP_K = 3
N_FOLDS = 5
SEED = 42

# Missing-value marker in the log export. Also used as the category for nulls.
MISSING = "\\N"

# Shop page modules whose clicks count as product clicks.
SHOP_MODULES = (
    "hczoi_good_best",
    "hczoi_good_accident",
    "hczoi_good_fitness",
    "hczoi_good_trip",
    "hczoi_good_estate",
    "hczoi_good_company",
    "hczoi_good_special",
)

# Title rules used as user features. Their conditions are defined in the title_rules table.
INTEREST_RULES = (
    "accident",
    "shanghai",
    "travel",
    "safe",
    "pet",
    "home",
    "child",
    "women",
    "car",
)


@dataclass(frozen=True)
class LogRules:
    """Rules that define a product click and split the log into history and label windows.

    Attributes:
        cutoff: First day of the label window, as yyyyMMdd. Earlier days are history.
        history_days: Length of the history window in days, or None for no lower bound.
        label_days: Length of the label window in days, or None for no upper bound.
        click_event: Event code of a click.
        module_entry: Zero-based position of the page module in the payload.
        module_prefix: Prefix shared by all of the site's module names.
        shop_modules: Modules whose clicks count as product clicks.
        product_entry: Zero-based position of the product id in the payload.
        product_pattern: Regular expression that a product id must match in full.
        vintages: Launch years (characters 3-4 of a product id) to build features for.
        interest_rules: Names of the title rules to build features for.
    """

    cutoff: int = 20200421
    history_days: int | None = None
    label_days: int | None = None
    click_event: str = "h320057"
    module_entry: int = 3
    module_prefix: str = "hczoi_"
    shop_modules: tuple[str, ...] = SHOP_MODULES
    product_entry: int = 6
    product_pattern: str = "[0-9]{11,14}"
    vintages: tuple[str, ...] = ("18", "19", "20")
    interest_rules: tuple[str, ...] = INTEREST_RULES

    def __post_init__(self) -> None:
        if self.cutoff_plus(0) != self.cutoff:
            raise ValueError(
                f"cutoff must be a date in the form yyyyMMdd, not {self.cutoff!r}"
            )
        if not 0 <= self.module_entry < self.product_entry:
            raise ValueError("the module's entry must come before the product's")

    def cutoff_plus(self, days: int) -> int:
        """Return the date ``days`` days after the cutoff, as yyyyMMdd."""
        day = datetime.strptime(str(self.cutoff), "%Y%m%d") + timedelta(days=days)
        return int(day.strftime("%Y%m%d"))


DEFAULT_RULES = LogRules()
