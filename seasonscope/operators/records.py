"""Record-level rules: key selection, validation and the columns of a title row.

Records arrive as variants. For the catalogue they are first reduced to a
struct of the twenty kept keys, each still a variant, so that an absent key
(SQL NULL) stays distinct from a key present with JSON null (a variant null).
Reducing before the shuffle keeps images, synopses and other unused keys off
the network.
"""

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonscope.config import DEFAULT_KEYS, TAG_KINDS
from seasonscope.functions import variant_sql as VS
from seasonscope.functions.timefmt import utc_instant

# Validation rules in the order they are checked; the first broken one is the reason.
RULES = ("mal_id", "genres", "explicit_genres", "themes", "demographics",
         "studios", "producers", "broadcast", "aired")


def _rec(rec) -> str:
    """SQL name of a record column (given as a name or a Column of that name)."""
    return rec if isinstance(rec, str) else rec._jc.toString()


def keep_keys_sql(record: str, keys: Sequence[str] = DEFAULT_KEYS) -> str:
    parts = ", ".join(f"'{k}', {VS.field(record, k)}" for k in keys)
    return f"named_struct({parts})"


def keep_keys(record, keys: Sequence[str] = DEFAULT_KEYS) -> Column:
    """A struct of the listed keys of a variant record, each a variant."""
    return F.expr(keep_keys_sql(_rec(record), keys))


def keep_keys_in_array(records, keys: Sequence[str] = DEFAULT_KEYS) -> Column:
    return F.expr(f"transform({_rec(records)}, r -> {keep_keys_sql('r', keys)})")


def kept_json(rec) -> Column:
    """JSON text of a reduced record: absent keys stay absent, JSON nulls stay null."""
    return F.to_json(rec if isinstance(rec, Column) else F.col(rec))


def _tag_array_ok(v: str) -> str:
    arr = VS.as_array(v)
    return (f"({arr} IS NOT NULL AND coalesce(forall({arr}, "
            f"e -> {VS.is_integer(VS.field('e', 'mal_id'))}), false))")


def _company_array_ok(v: str) -> str:
    arr = VS.as_array(v)
    return f"({arr} IS NOT NULL AND coalesce(forall({arr}, e -> {VS.is_object('e')}), false))"


def _object_or_absent(v: str) -> str:
    return f"({v} IS NULL OR {VS.is_object(v)})"


def rule_checks_sql(rec: str) -> dict:
    """Rule name -> SQL that is true when the record passes the rule."""
    checks = {"mal_id": VS.is_integer(f"{rec}.mal_id")}
    for kind in TAG_KINDS:
        checks[kind] = _tag_array_ok(f"{rec}.{kind}")
    checks["studios"] = _company_array_ok(f"{rec}.studios")
    checks["producers"] = _company_array_ok(f"{rec}.producers")
    checks["broadcast"] = _object_or_absent(f"{rec}.broadcast")
    checks["aired"] = _object_or_absent(f"{rec}.aired")
    return checks


def invalid_reason(rec) -> Column:
    """Name of the first rule the record breaks, NULL for a valid record."""
    checks = rule_checks_sql(_rec(rec))
    branches = " ".join(f"WHEN NOT {checks[name]} THEN '{name}'" for name in RULES)
    return F.expr(f"CASE {branches} END")


def tag_ids(rec, kind: str) -> Column:
    """Tag ids of one kind, in array order, repeats kept."""
    arr = VS.as_array(f"{_rec(rec)}.{kind}")
    return F.expr(f"transform({arr}, e -> {VS.as_long(VS.field('e', 'mal_id'))})")


def companies(rec, kind: str) -> Column:
    """Studios or producers as ``array<struct<id, type, name, url>>``."""
    arr = VS.as_array(f"{_rec(rec)}.{kind}")
    fields = (f"'id', {VS.as_long(VS.field('e', 'mal_id'))}, "
              f"'type', {VS.as_string(VS.field('e', 'type'))}, "
              f"'name', {VS.as_string(VS.field('e', 'name'))}, "
              f"'url', {VS.as_string(VS.field('e', 'url'))}")
    return F.expr(f"transform({arr}, e -> named_struct({fields}))")


def broadcast(rec) -> Column:
    b = f"{_rec(rec)}.broadcast"
    fields = ", ".join(f"'{a}', {VS.as_string(VS.field(b, k))}" for k, a in
                       (("day", "day"), ("time", "time"), ("timezone", "timezone"),
                        ("string", "string_text")))
    return F.expr(f"named_struct({fields})")


def aired(rec) -> Column:
    a = f"{_rec(rec)}.aired"
    return F.struct(utc_instant(F.expr(VS.as_string(VS.field(a, "from")))).alias("aired_from"),
                    utc_instant(F.expr(VS.as_string(VS.field(a, "to")))).alias("aired_to"),
                    F.expr(VS.as_string(VS.field(a, "string"))).alias("string_text"))


def title_columns(rec) -> list:
    """The twenty stored title columns (without season_id) of a reduced record."""
    r = _rec(rec)
    sql = {
        "mal_id": VS.as_long(f"{r}.mal_id"),
        "url": VS.as_string(f"{r}.url"),
        "approved": VS.as_boolean_int(f"{r}.approved"),
        "title": VS.as_string(f"{r}.title"),
        "title_english": VS.as_string(f"{r}.title_english"),
        "title_japanese": VS.as_string(f"{r}.title_japanese"),
        "aired_json": VS.json_text(f"{r}.aired", "{}"),
        "rating": VS.as_string(f"{r}.rating"),
        "season": VS.as_string(f"{r}.season"),
        "year": VS.as_int(f"{r}.year"),
        "broadcast_json": VS.json_text(f"{r}.broadcast", "{}"),
        "studios_json": VS.json_text(f"{r}.studios", "[]"),
        "genres_json": VS.json_text(f"{r}.genres", "[]"),
        "explicit_genres_json": VS.json_text(f"{r}.explicit_genres", "[]"),
        "themes_json": VS.json_text(f"{r}.themes", "[]"),
        "demographics_json": VS.json_text(f"{r}.demographics", "[]"),
        "score": VS.as_number(f"{r}.score"),
        "scored_by": VS.as_long(f"{r}.scored_by"),
        "source": VS.as_string(f"{r}.source"),
    }
    return [F.expr(v).alias(k) for k, v in sql.items()]

TITLE_COLUMNS = ("mal_id", "url", "approved", "title", "title_english", "title_japanese",
                 "aired_json", "rating", "season", "year", "broadcast_json", "studios_json",
                 "genres_json", "explicit_genres_json", "themes_json", "demographics_json",
                 "score", "scored_by", "source")
