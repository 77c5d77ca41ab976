"""Default arguments for the built-in queries; each can be overridden by keyword."""

from datetime import UTC, datetime
from types import MappingProxyType

# Year and partners used for single runs and partner comparisons.
YEAR = 2023
PARTNER = "VELMORA"
PARTNER_GROUP = " VELMORA, TASKARIA,ORUNDEL,VELMORA"
DOCUMENT_PARTNERS = ("VELMORA", "CÔTE D'AMBREL")
FLAT_RATES = MappingProxyType({"VELMORA": 10.0, "TASKARIA": 20.0})

# Years and product codes looked up by the stored SQL statements.
LOOKUP_YEARS = (2020, 2021)
LOOKUP_PRODUCTS = ("010121", "010129", "010130")

# Cutoff timestamps between consecutive batches of customs lines, and the year to forecast.
DELIVERY_CUT_OFFS = (datetime(2023, 7, 1, tzinfo=UTC), datetime(2024, 7, 1, tzinfo=UTC))
FORECAST_YEAR = 2024

# Names of the mapping files in the landing data.
SECTOR_MAP = "sectors_default.json"
FINER_SECTOR_MAP = "sectors_medium.json"
USE_MAP = "end_use.json"
