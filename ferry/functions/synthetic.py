"""Seeded synthetic values: every generator is a pure Column expression of a seed.

The seed comes from ``hashing.pseudo_seed`` of a key column, so two tables that pseudonymise
the same key get the same replacement value and still join after masking. Pools are picked
with ``element_at(pool, seed % n + 1)``; derived digits come from md5 of the seed and a salt,
so different generators of one seed do not move together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_NAMES = [
    "Ada", "Bruno", "Carla", "Dmitri", "Elena", "Farid", "Greta", "Hugo", "Ines", "Jonas",
    "Kira", "Lorenzo", "Maya", "Nils", "Olga", "Pavel", "Quinn", "Rosa", "Sami", "Tessa",
    "Umar", "Vera", "Wim", "Xenia", "Yusuf", "Zora", "Anton", "Bea", "Cyril", "Dalia",
]
LAST_NAMES = [
    "Alder", "Brook", "Castell", "Dorn", "Ember", "Falk", "Grove", "Hale", "Ivers", "Jansen",
    "Kell", "Lund", "Marsh", "Nolan", "Orr", "Pike", "Quarry", "Reed", "Stone", "Thorne",
    "Underhill", "Vale", "Wold", "Yardley", "Zell", "Ashby", "Birch", "Cole", "Dale", "Eske",
]
CITIES = ["Aldport", "Brightwater", "Cedar Falls", "Dunmore", "Eastvale", "Fairhaven", "Glenrock",
          "Highmoor", "Ironbridge", "Juniper Bay", "Kingsreach", "Lakemont"]
COUNTRIES = ["Norland", "Estmark", "Valdoria", "Sundera", "Westreach", "Corvia", "Maretta", "Ostland"]
COMPANIES = ["Acme Holdings", "Bluefield Ltd", "Cobalt Works", "Driftwood Group", "Evergreen Co",
             "Fulcrum Partners", "Granite Systems", "Harbor Logistics"]
COLOURS = ["amber", "azure", "crimson", "emerald", "indigo", "ivory", "olive", "slate", "teal", "violet"]
JOBS = ["analyst", "baker", "carpenter", "designer", "engineer", "farmer", "geologist", "historian",
        "illustrator", "journalist", "librarian", "mechanic", "nurse", "pilot", "surveyor", "teacher"]
STREETS = ["Oak Street", "Mill Lane", "High Road", "Church Way", "Station Road", "Park Avenue",
           "River Walk", "Hill Crescent"]
WORDS = ["amber", "bright", "calm", "distant", "early", "gentle", "hollow", "quiet", "rapid",
         "silver", "steady", "warm", "river", "meadow", "harbor", "summit", "lantern", "orchard"]
DOMAINS = ["example.com", "example.org", "example.net", "mail.example", "post.example"]

# Birth dates of generated people make them 18 to 80 years old on this day.
AGE_BASE_DAY = "2025-03-01"


def _pick(pool: list[str], seed: Column, salt: int = 0) -> Column:
    arr = F.array(*[F.lit(v) for v in pool])
    idx = F.pmod(seed + F.lit(salt), F.lit(len(pool))) + F.lit(1)
    return F.element_at(arr, idx.cast("int"))


def _digits(seed: Column, salt: str, n: int) -> Column:
    """``n`` decimal digits derived from md5(salt:seed); n ≤ 15."""
    raw = F.conv(F.substring(F.md5(F.concat(F.lit(salt + ":"), seed.cast("string"))), 1, 13), 16, 10)
    return F.substring(F.lpad(raw, 16, "0"), 17 - n, n)


def fake_first_name(seed: Column) -> Column:
    return _pick(FIRST_NAMES, seed)


def fake_last_name(seed: Column) -> Column:
    return _pick(LAST_NAMES, F.floor(seed / len(FIRST_NAMES)))


def fake_name(seed: Column) -> Column:
    return F.concat_ws(" ", fake_first_name(seed), fake_last_name(seed))


def fake_username(seed: Column) -> Column:
    return F.concat(F.lower(fake_first_name(seed)), F.lit("_"), F.pmod(seed, F.lit(10000)).cast("string"))


def fake_email(seed: Column) -> Column:
    return F.concat(
        F.lower(fake_first_name(seed)), F.lit("."), F.lower(fake_last_name(seed)),
        F.pmod(seed, F.lit(1000)).cast("string"), F.lit("@"), _pick(DOMAINS, seed, 7),
    )


def fake_url(seed: Column) -> Column:
    return F.concat(F.lit("https://www."), _pick(DOMAINS, seed, 3), F.lit("/"), _pick(WORDS, seed, 5))


def fake_city(seed: Column) -> Column:
    return _pick(CITIES, seed, 11)


def fake_country(seed: Column) -> Column:
    return _pick(COUNTRIES, seed, 13)


def fake_company(seed: Column) -> Column:
    return _pick(COMPANIES, seed, 17)


def fake_color(seed: Column) -> Column:
    return _pick(COLOURS, seed, 19)


def fake_job(seed: Column) -> Column:
    return _pick(JOBS, seed, 23)


def fake_address(seed: Column) -> Column:
    number = (F.pmod(seed, F.lit(250)) + 1).cast("string")
    return F.concat_ws(", ", F.concat_ws(" ", number, _pick(STREETS, seed, 29)), fake_city(seed))


def fake_sentence(seed: Column) -> Column:
    words = [_pick(WORDS, F.floor(seed / (i + 1)), 31 * i) for i in range(6)]
    return F.concat(F.initcap(F.concat_ws(" ", *words)), F.lit("."))


def fake_text(seed: Column) -> Column:
    return F.concat_ws(" ", fake_sentence(seed), fake_sentence(seed + 7), fake_sentence(seed + 13))


def fake_phone(seed: Column) -> Column:
    d = _digits(seed, "phone", 10)
    return F.concat(F.lit("+1-"), F.substring(d, 1, 3), F.lit("-"), F.substring(d, 4, 3), F.lit("-"), F.substring(d, 7, 4))


def fake_ssn(seed: Column) -> Column:
    d = _digits(seed, "ssn", 9)
    return F.concat(F.lit("9"), F.substring(d, 2, 2), F.lit("-"), F.substring(d, 4, 2), F.lit("-"), F.substring(d, 6, 4))


def fake_postcode(seed: Column) -> Column:
    return _digits(seed, "postcode", 5)


def fake_iban(seed: Column) -> Column:
    return F.concat(F.lit("XX"), _digits(seed, "iban-check", 2), _digits(seed, "iban-a", 9), _digits(seed, "iban-b", 9))


def fake_license(seed: Column) -> Column:
    return F.concat(F.upper(F.substring(F.md5(F.concat(F.lit("lic:"), seed.cast("string"))), 1, 3)), F.lit("-"),
                    _digits(seed, "license", 6))


def fake_ipv4(seed: Column) -> Column:
    h = F.md5(F.concat(F.lit("ip:"), seed.cast("string")))
    octets = [F.conv(F.substring(h, 1 + 2 * i, 2), 16, 10) for i in range(4)]
    first = (F.pmod(octets[0].cast("int"), F.lit(223)) + 1).cast("string")
    return F.concat_ws(".", first, octets[1], octets[2], octets[3])


def luhn_check_digit(payload: Column, length: int) -> Column:
    """Check digit that makes ``payload`` (``length`` digits) + digit pass the Luhn test."""
    terms = []
    for i in range(1, length + 1):
        d = F.substring(payload, i, 1).cast("int")
        # From the right of the full number, the payload's last digit is doubled, then every second one.
        if (length - i) % 2 == 0:
            d2 = d * 2
            terms.append(F.when(d2 > 9, d2 - 9).otherwise(d2))
        else:
            terms.append(d)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10)).cast("string")


def fake_credit_card(seed: Column) -> Column:
    payload = F.concat(F.lit("4"), _digits(seed, "card", 14))
    return F.concat(payload, luhn_check_digit(payload, 15))


def fake_integer(seed: Column, lo: int = 1, hi: int = 999999) -> Column:
    return (F.lit(lo) + F.pmod(seed, F.lit(hi - lo + 1))).cast("bigint")


def fake_date(seed: Column) -> Column:
    """A date within the 20 years before the base day."""
    return F.date_sub(F.lit(AGE_BASE_DAY).cast("date"), F.pmod(seed, F.lit(20 * 365)).cast("int"))


def fake_dob(seed: Column) -> Column:
    """A birth date making the person 18 to 80 years old on the base day."""
    youngest = F.add_months(F.lit(AGE_BASE_DAY).cast("date"), -18 * 12)
    return F.date_sub(youngest, F.pmod(seed, F.lit(62 * 365)).cast("int"))


def fake_uuid(seed: Column) -> Column:
    h = F.md5(F.concat(F.lit("uuid:"), seed.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def unknown_generator(seed: Column) -> Column:
    """Fallback value for a generator name that is not known: SYNTHETIC_ + 8 hex digits."""
    return F.concat(F.lit("SYNTHETIC_"), F.lower(F.lpad(F.hex(seed), 8, "0")))


GENERATORS: dict[str, Callable[[Column], Column]] = {
    "fake_name": fake_name,
    "fake_first_name": fake_first_name,
    "fake_last_name": fake_last_name,
    "fake_username": fake_username,
    "fake_email": fake_email,
    "fake_url": fake_url,
    "fake_city": fake_city,
    "fake_country": fake_country,
    "fake_company": fake_company,
    "fake_color": fake_color,
    "fake_job": fake_job,
    "fake_address": fake_address,
    "fake_sentence": fake_sentence,
    "fake_text": fake_text,
    "fake_phone": fake_phone,
    "fake_ssn": fake_ssn,
    "fake_postcode": fake_postcode,
    "fake_iban": fake_iban,
    "fake_license": fake_license,
    "fake_ipv4": fake_ipv4,
    "fake_credit_card": fake_credit_card,
    "fake_integer": fake_integer,
    "fake_date": fake_date,
    "fake_dob": fake_dob,
    "fake_uuid": fake_uuid,
}


def generate(name: str, seed: Column, config: dict | None = None) -> Column:
    """Value of generator ``name`` for ``seed``; unknown names give the SYNTHETIC_ fallback."""
    config = config or {}
    if name == "fake_integer":
        return fake_integer(seed, int(config.get("min", 1)), int(config.get("max", 999999)))
    fn = GENERATORS.get(name)
    return fn(seed) if fn else unknown_generator(seed)


# ---- The same generators written as DuckDB SQL text, used by the SQL checks in tests ------------

def seed_sql(value_sql: str) -> str:
    """DuckDB text of ``hashing.pseudo_seed`` over a SQL value."""
    return (f"(CASE WHEN ({value_sql}) IS NULL THEN 42 ELSE "
            f"('0x' || substr(md5(cast(({value_sql}) AS VARCHAR)), 1, 8))::BIGINT % 2147483648 END)")


def _pool_sql(pool: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in pool) + "]"


def fake_name_sql(seed: str) -> str:
    first = f"{_pool_sql(FIRST_NAMES)}[({seed}) % {len(FIRST_NAMES)} + 1]"
    last = f"{_pool_sql(LAST_NAMES)}[(({seed}) // {len(FIRST_NAMES)}) % {len(LAST_NAMES)} + 1]"
    return f"concat_ws(' ', {first}, {last})"


def fake_date_sql(seed: str) -> str:
    return f"(DATE '{AGE_BASE_DAY}' - CAST(({seed}) % {20 * 365} AS INTEGER))"
