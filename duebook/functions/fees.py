"""Late fee calculations: prorated, monthly and rule-based."""

from dataclasses import dataclass
from decimal import Decimal

from duebook.functions.amounts import round_to_cents

# Fee rate from the worksheet, as a fraction of the premium per full month late.
MONTHLY_RATE = Decimal("0.005")


@dataclass(frozen=True)
class ProratedFee:
    """An uncapped fee of ``rate`` times the premium per ``period_days`` late, prorated daily."""

    rate: Decimal = Decimal("0.025")
    period_days: int = 30

    def of_premium_days(self, premium_days: str) -> str:
        """Compute the fee from premium-days (premium times days late), per payment or summed."""
        return f"({premium_days}) * {self.rate}BD / {self.period_days}"

    def of_payment(self, premium: str, days_late: str) -> str:
        """Compute the unrounded fee for one payment. Negative or null days count as zero."""
        return self.of_premium_days(f"{premium} * greatest({days_late}, 0)")

    def estimate(self, premium_days: str) -> str:
        """Compute the fee on summed premium-days as a double, so the total is rounded only once."""
        return self.of_premium_days(f"CAST({premium_days} AS DOUBLE)")


STANDARD_FEE = ProratedFee()


def monthly_fee_rate(months_late: str, rate: Decimal = MONTHLY_RATE) -> str:
    """Return the fee as a fraction of the premium for the given number of full months late."""
    return f"({months_late} * {rate}BD)"


def flat_fee(rule: str) -> str:
    """Return the flat component of a rule's fee; 0 if the rule is null."""
    return f"coalesce({rule}.flat_fee, 0)"


def percentage_fee(rule: str, premium: str) -> str:
    """Return a rule's percentage-of-premium fee, rounded to cents; 0 if the rule is null."""
    return round_to_cents(
        f"IF({rule} IS NULL, 0, {premium} * coalesce({rule}.pct_fee, 0))"
    )


def rule_fee(rule: str, premium: str) -> str:
    """Return a rule's total fee; 0 if the rule is null, null if only the premium is null."""
    return round_to_cents(f"{flat_fee(rule)} + {percentage_fee(rule, premium)}")
