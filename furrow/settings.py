"""Company-wide settings of the seed module.

The settings are a single record in the ERP, not a table; jobs take them as a
frozen value whose fields enter query plans as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

WARNING = "Warning"
BLOCK = "Block"


@dataclass(frozen=True)
class Settings:
    """Seed module settings with their declared defaults.

    ``mixing_policy`` is the setting labelled "Expired Batch Handling"
    (``safety_stock_logic``): it decides whether a mixing conflict warns or
    blocks. ``None`` means the settings record is absent, which blocks.
    """

    naming_series_prefix: str = "VAR-"
    default_item_group: str | None = None
    default_stock_uom: str | None = None
    retest_interval_days: int = 180
    mixing_policy: str | None = WARNING

    @property
    def effective_mixing_policy(self) -> str:
        return WARNING if self.mixing_policy == WARNING else BLOCK

    @property
    def stock_uom(self) -> str:
        return self.default_stock_uom or "Kg"


DEFAULT_SETTINGS = Settings()
