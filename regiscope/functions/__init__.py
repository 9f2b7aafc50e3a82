"""Column expressions used across the jobs."""

from regiscope.functions.csv_fields import header_text, separator_of, split_fields, unquote
from regiscope.functions.ids import (
    blank_to_null,
    digits_only,
    division_number,
    id_key,
    id_root,
    is_full_id,
)
from regiscope.functions.registry import capital_band, count_where, flag, is_active, tax_regime
from regiscope.functions.text import (
    fold,
    fold_label,
    fold_name,
    is_present,
    nfkd,
    strip_marks,
    trim_space,
)

__all__ = [
    "blank_to_null", "capital_band", "count_where", "digits_only", "division_number", "flag",
    "fold", "fold_label", "fold_name", "header_text", "id_key", "id_root", "is_active",
    "is_full_id", "is_present", "nfkd", "separator_of", "split_fields", "strip_marks",
    "tax_regime", "trim_space", "unquote",
]
