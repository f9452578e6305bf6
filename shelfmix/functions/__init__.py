"""Column expressions shared by the jobs (all built-in, JVM side)."""

from shelfmix.functions.names import clean_name, fold_fullwidth, name_is_clean, norm_name
from shelfmix.functions.shares import round_share, share_of

__all__ = [
    "clean_name", "fold_fullwidth", "name_is_clean", "norm_name",
    "round_share", "share_of",
    
    
]
