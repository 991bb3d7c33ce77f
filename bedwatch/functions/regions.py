"""Regions derived from phone numbers and addresses.

Two region notions coexist: the phone-prefix region stamped on each stored
reading, and the directory region taken from the first two characters of the
address. They disagree by design (provinces merge in the address form), so
each job names the one it uses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Area-code prefixes of Korean phone numbers and the region each one denotes.
# No prefix starts another, so the order of tests does not matter.
PHONE_PREFIX_REGIONS: tuple[tuple[str, str], ...] = (
    ("02", "서울"),
    ("031", "경기"),
    ("032", "인천"),
    ("033", "강원"),
    ("041", "충남"),
    ("042", "대전"),
    ("043", "충북"),
    ("044", "세종"),
    ("051", "부산"),
    ("052", "울산"),
    ("053", "대구"),
    ("054", "경북"),
    ("055", "경남"),
    ("061", "전남"),
    ("062", "광주"),
    ("063", "전북"),
    ("064", "제주"),
)

# Region for phone numbers matching no prefix ("other").
OTHER_REGION = "기타"

# Provinces whose two-character abbreviation is not their first two characters.
PROVINCE_ABBREVIATIONS: tuple[tuple[str, str], ...] = (
    ("충청북도", "충북"),
    ("충청남도", "충남"),
    ("경상북도", "경북"),
    ("경상남도", "경남"),
    ("전라북도", "전북"),
    ("전라남도", "전남"),
)

SEOUL = "서울"
GYEONGGI_PREFIX = "경기도"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_region(tel: Column | str, prefixes=PHONE_PREFIX_REGIONS, other: str = OTHER_REGION) -> Column:
    """Region of the first prefix the untrimmed number starts with; ``other`` otherwise, NULL included."""
    tel = _col(tel)
    first_prefix, first_region = prefixes[0]
    chain = reduce(
        lambda acc, pr: acc.when(tel.startswith(pr[0]), pr[1]),
        prefixes[1:],
        F.when(tel.startswith(first_prefix), first_region),
    )
    return chain.otherwise(other)


def address_region(addr: Column | str) -> Column:
    """First two characters (not bytes) of the address; ``''`` for an empty address."""
    return F.substring(_col(addr), 1, 2)


def province_region(addr: Column | str) -> Column:
    """Address region with the split provinces abbreviated the way phone regions are."""
    addr = _col(addr)
    first_name, first_abbr = PROVINCE_ABBREVIATIONS[0]
    chain = reduce(
        lambda acc, pa: acc.when(addr.startswith(pa[0]), pa[1]),
        PROVINCE_ABBREVIATIONS[1:],
        F.when(addr.startswith(first_name), first_abbr),
    )
    return chain.otherwise(address_region(addr))


def district(addr: Column | str) -> Column:
    """First space-separated word of the address that ends in 구 and has at least two characters.

    NULL when the address has none.
    """
    word = F.regexp_extract(_col(addr), r"(?<![^ ])([^ ]+구)(?![^ ])", 1)
    return F.when(word != "", word)
