"""List prices and SLA tiers for subscription plans.

Both lookups require an exact plan name: ``gold`` and ``Gold `` do not match ``Gold``.
"""

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

# List price of each known plan.
PLAN_PRICES = {
    "Basic": Decimal("6.00"),
    "Bronze": Decimal("8.00"),
    "Business": Decimal("10.00"),
    "Diamond": Decimal("14.00"),
    "Essential": Decimal("9.00"),
    "Free Trial": Decimal("0.00"),
    "Gold": Decimal("25.00"),
    "Platinum": Decimal("9.00"),
    "Premium": Decimal("13.00"),
    "Professional": Decimal("17.00"),
    "Silver": Decimal("11.00"),
    "Standard": Decimal("13.00"),
    "Starter": Decimal("5.00"),
    "Student": Decimal("2.00"),
}
DEFAULT_PRICE = Decimal("0.00")

# Plans in each SLA tier. The tier cannot be derived from the price.
SLA_PLANS = {
    "High": ("Business", "Diamond", "Gold", "Platinum", "Premium"),
    "Normal": ("Bronze", "Essential", "Professional", "Silver", "Standard"),
}
DEFAULT_SLA = "Low"

KNOWN_PLANS = tuple(PLAN_PRICES)
PAID_PLANS = tuple(plan for plan, price in PLAN_PRICES.items() if price > 0)
TRIAL_PLAN = "Free Trial"

PRICE_TYPE = "decimal(4,2)"
MONEY_TYPE = "decimal(18,2)"
SLA_FUNCTION = "fn_subscription_sla"


def plan_price(plan_col: str = "plan") -> Column:
    """Return the plan's list price, defaulting to zero for unknown and null plans."""
    cases = " ".join(
        f"WHEN '{name}' THEN {price}" for name, price in PLAN_PRICES.items()
    )
    return expr(f"CASE `{plan_col}` {cases} ELSE {DEFAULT_PRICE} END").cast(PRICE_TYPE)


def plan_sla(plan_col: str = "plan") -> Column:
    """Return the plan's SLA tier, defaulting to the lowest for unknown and null plans."""
    return expr(_build_sla_sql(plan_col))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)


def register_functions(spark: SparkSession) -> None:
    """Register the SLA lookup as a SQL function. The optimizer inlines it as a CASE expression."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {SLA_FUNCTION}(plan STRING) "
        f"RETURNS STRING RETURN {_build_sla_sql('plan')}"
    )


def _build_sla_sql(plan_col: str) -> str:
    cases = " ".join(
        f"WHEN `{plan_col}` IN ({', '.join(map(repr, plans))}) THEN '{sla}'"
        for sla, plans in SLA_PLANS.items()
    )
    return f"CASE {cases} ELSE '{DEFAULT_SLA}' END"
