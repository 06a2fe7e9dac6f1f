"""Column names, target predicate and calendar parameters of a panel.

One frozen object carries everything that would otherwise be a constant
scattered through the code, so the same jobs serve other entities, other
target products or another period length.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# The seven household demographic columns carried on every purchase line.
DEMOGRAPHIC_COLUMNS = (
    "marital_status_code",
    "age_desc",
    "income_desc",
    "homeowner_desc",
    "hh_comp_desc",
    "household_size_desc",
    "kid_category_desc",
)


@dataclass(frozen=True)
class PanelSpec:
    """What a panel is built from and how its columns are named.

    entity:      the column whose values become panel rows (a household).
    basket:      shopping-trip identifier; lines with one count toward numBaskets.
    day:         integer day number; weeks count back from the largest day.
    item:        column compared with ``target`` to flag a target purchase.
    target:      exact value of ``item`` that marks a target line.
    period:      days per week.
    n_lags:      number of weekly flags, the label (lag 0) included.
    order:       column giving file order, used for "first value" features.
    flag_prefix: flag column names are ``flag_prefix + str(lag)``.
    count_name:  name of the per-entity line count.
    """

    entity: str = "household_key"
    basket: str = "basket_id"
    day: str = "day"
    item: str = "commodity_desc"
    target: str = "EGGS"
    period: int = 7
    n_lags: int = 4
    order: str = "row_seq"
    flag_prefix: str = "eggPurchase_week"
    count_name: str = "numBaskets"
    demographics: tuple[str, ...] = field(default=DEMOGRAPHIC_COLUMNS)

    def flag(self, lag: int) -> str:
        return f"{self.flag_prefix}{lag}"

    @property
    def flags(self) -> list[str]:
        return [self.flag(k) for k in range(self.n_lags)]

    @property
    def label(self) -> str:
        return self.flag(0)

    @property
    def lag_features(self) -> list[str]:
        return [self.flag(k) for k in range(1, self.n_lags)]


DEFAULT_SPEC = PanelSpec()
