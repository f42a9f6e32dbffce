"""Column-expression helpers shared by the jobs; all run inside whole-stage codegen."""

from tessera.functions.columns import (
    hash_draw,
    md5_draw,
    round_ratio,
    utc_day,
    utc_hour,
    utc_wall,
    weekday_utc,
)

__all__ = ["hash_draw", "md5_draw", "round_ratio", "utc_day", "utc_hour", "utc_wall", "weekday_utc"]
