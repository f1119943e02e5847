"""Business constants of the finance jobs, in one frozen object.

Every value here must equal the finance team's rate cards and ledger setup for
results to agree with their reports; jobs take a ``Settings`` so that a new
rate card is a parameter, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# VHC hourly rate per service code (codes compared trimmed and lower-cased).
VHC_SERVICE_RATES = {"da": 98.72, "pc": 115.05, "ri": 73.00}

# CHSP hourly rate per outlet: the first label contained in the outlet wins,
# in this order. Outlets naming Community Home Support are priced separately.
CHSP_OUTLET_RATES = (
    ("Allied Health and Therapy Services", 136.52),
    ("Domestic Assistance", 65.24),
    ("Home or Community General Respite", 61.84),
    ("Individual Social Support", 55.74),
    ("Personal Care", 64.69),
)
CHSP_HOME_SUPPORT_OUTLET = "Community Home Support"
CHSP_HOME_SUPPORT_SERVICE = "Domestic Assistance"
CHSP_HOME_SUPPORT_RATE = 65.24

# The seven direct-wage ledger accounts, as the finance workbook spells them.
WAGE_GL_LABELS = (
    "50001 - Direct Wages - General",
    "50007 - Direct Wages - Broken Shift Allowance",
    "50008 - Direct Wages - Minimum 2 hour Allowance",
    "50010 - Direct Wages - Overtime",
    "50011 - Direct Wages - Public Holiday",
    "50012 - Direct Wages - Travel",
    "50013 - Direct Wages - Other Allowances",
)
# Workbook accounts split by hour share only: allowances and travel.
HOURS_ONLY_GL_LABELS = (
    "50007 - Direct Wages - Broken Shift Allowance",
    "50008 - Direct Wages - Minimum 2 hour Allowance",
    "50012 - Direct Wages - Travel",
    "50013 - Direct Wages - Other Allowances",
)
# Workbook accounts whose lines are ranked by rate on multi-group shifts.
PHASED_GL_LABELS = (
    "50001 - Direct Wages - General",
    "50010 - Direct Wages - Overtime",
    "50011 - Direct Wages - Public Holiday",
)
# Numeric codes of the wage accounts whose top-rate lines go to aged care.
RATE_RANKED_GL_CODES = (50001, 50010, 50011)

# Invoice revenue accounts.
REVENUE_SERVICES = "40101 - HCP Revenue - Services"
REVENUE_CARE_MANAGEMENT = "40103 - HCP Revenue - Care Management"
REVENUE_OTHER = "40105 - HCP Revenue - Other"

# Multiplier applied to allocated wages for payroll tax, super and leave.
ON_COST = 1.2075
# Purchases are reported net of this divisor (a 5% package fee).
PURCHASE_DIVISOR = 1.05


@dataclass(frozen=True)
class Settings:
    """Tunable rules of one run; defaults are the finance team's."""

    on_cost: float = ON_COST
    purchase_divisor: float = PURCHASE_DIVISOR
    vhc_rates: dict = field(default_factory=lambda: dict(VHC_SERVICE_RATES))
    chsp_outlet_rates: tuple = CHSP_OUTLET_RATES
    wage_gl_labels: tuple = WAGE_GL_LABELS
    hours_only_gl_labels: tuple = HOURS_ONLY_GL_LABELS
    phased_gl_labels: tuple = PHASED_GL_LABELS
    rate_ranked_gl_codes: tuple = RATE_RANKED_GL_CODES
    # Expanded claims: split a list that ends in "..." instead of leaving it unresolved.
    allow_truncated_claims: bool = False
    # Visit cost allocation ranks lines by their currency rate; False reads the rate
    # text as a plain number, so "$39.37" counts as 0 (older exports' behaviour).
    currency_rates: bool = True


DEFAULT = Settings()
