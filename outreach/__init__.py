"""Monthly reminder campaigns on Spark: member targeting, channel routing and reporting."""

from outreach.periods import Period
from outreach.settings import BRUSSELS, WALLONIE, Region, Settings

__all__ = ["BRUSSELS", "WALLONIE", "Period", "Region", "Settings"]
