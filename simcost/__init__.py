"""Attribution of mobile connectivity costs across a fleet of connected devices, on Spark."""

from simcost.config import Calendar, Rules
from simcost.plans.billing import run_billing
from simcost.plans.costing import Costing
from simcost.session import get_session
from simcost.sources.tables import Tables
from simcost.suppliers import SUPPLIER_NAMES

__all__ = [
    "SUPPLIER_NAMES",
    "Calendar",
    "Costing",
    "Rules",
    "Tables",
    "get_session",
    "run_billing",
]
