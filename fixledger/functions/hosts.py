r"""The two ways to read a host name out of a target such as ``sql01.corp.example:master``.

*Discovery* decides which hosts may be registered. It forgives quotes and any domain, but distrusts
what could be a file or an instance. *Linking* ties a finding to a registered host. It accepts any
instance or path, but only the home domain. So ``SQL01\INST1`` links without registering anything,
and ``SQL01.other.example`` registers SQL01 without being linked to it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    get,
    instr,
    left,
    length,
    lit,
    replace,
    rtrim,
    split,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from fixledger.functions.expressions import (
    ColumnOrName,
    as_column,
    first_matching_label,
)
from fixledger.functions.text import is_one_of, matches, strip, upper

# Placeholders that assessment tools write instead of a host name.
IGNORE_WORDS = ("none", "file", "errorlog", "transactionlogfile")

MIN_NAME_LENGTH = 3
HOST_CHARACTERS = "[A-Za-z0-9-]+"
DATABASE_SUFFIX = "DB"


def extract_hosts(
    targets: ColumnOrName,
    ignore_words: Sequence[str] = IGNORE_WORDS,
    domain_suffix: str | None = None,
) -> Column:
    """Extract uppercase host names from a ``;``-delimited string for discovery, preserving order and duplicates.

    If ``domain_suffix`` is set, names in its subdomains are excluded.
    """
    return _parse_hosts(split(targets, ";"), ignore_words, domain_suffix)


def extract_host(
    target: ColumnOrName,
    ignore_words: Sequence[str] = IGNORE_WORDS,
    domain_suffix: str | None = None,
) -> Column:
    """Extract the host name from a single target for discovery, or return null if there is none."""
    return get(_parse_hosts(array(target), ignore_words, domain_suffix), 0)


def _parse_hosts(
    targets: Column, ignore_words: Sequence[str], domain_suffix: str | None
) -> Column:
    def is_candidate(target: Column) -> Column:
        is_ignored = is_one_of(target, ignore_words) | upper(target).contains(":FILE:")
        return (length(target) >= MIN_NAME_LENGTH) & ~is_ignored

    def remove_domain(name: Column) -> Column:
        first_label = substring_index(name, ".", 1)
        if not domain_suffix:
            return first_label
        without_suffix = rtrim(left(name, length(name) - len(domain_suffix)), lit("."))
        return when(
            upper(name).endswith(domain_suffix.upper()), without_suffix
        ).otherwise(first_label)

    names = transform(targets, _unquote)
    names = transform(
        names, lambda name: when(is_candidate(name), _host_from_drive_path(name))
    )
    names = transform(
        names, lambda name: remove_domain(_host_from_database_target(name))
    )
    names = transform(
        names, lambda name: when(matches(name, HOST_CHARACTERS), upper(name))
    )
    return F.filter(names, lambda name: ~name.endswith(DATABASE_SUFFIX))


def _unquote(target: Column) -> Column:
    """Strip up to two levels of surrounding whitespace and double quotes."""
    quote = lit('"')
    unquoted = btrim(strip(btrim(strip(target), quote)), quote)
    return when(target.contains('"'), unquoted).otherwise(strip(target))


def _host_from_drive_path(target: Column) -> Column:
    r"""Extract ``HOST`` from ``HOST\C:\data``. Return null if the backslash is not followed by a drive."""
    backslash_pos = instr(target, "\\")
    is_drive_path = substring(target, backslash_pos + 2, 1) == ":"
    return when(~target.contains("\\"), target).when(
        is_drive_path, strip(left(target, backslash_pos - 1))
    )


def _host_from_database_target(target: Column) -> Column:
    """Extract ``HOST`` from ``HOST:master``. Return null if the colon follows a drive letter."""
    colon_pos = instr(target, ":")
    return when(~target.contains(":"), target).when(
        colon_pos != 2, strip(left(target, colon_pos - 1))
    )


def qualified_host(target: ColumnOrName) -> Column:
    """Uppercase a target and remove its database, instance or path, keeping the domain."""
    target = trim(target)
    server = when(substring(target, 2, 1) == ":", target).otherwise(
        substring_index(target, ":", 1)
    )
    return upper(trim(substring_index(server, "\\", 1)))


def in_domain(name: Column, domain_suffix: str | None) -> Column:
    """Check whether an uppercase name ends with ``domain_suffix``."""
    return name.endswith(domain_suffix.upper()) if domain_suffix else lit(False)


def strip_domain(name: Column, domain_suffix: str | None) -> Column:
    """Remove all occurrences of ``domain_suffix`` from an uppercase name that ends with it."""
    if not domain_suffix:
        return name
    without_suffix = trim(replace(name, lit(domain_suffix.upper())))
    return when(in_domain(name, domain_suffix), without_suffix).otherwise(name)


def normalize_host(target: ColumnOrName, domain_suffix: str | None = None) -> Column:
    """Normalize a target to its lookup key in the object map."""
    return strip_domain(qualified_host(target), domain_suffix)


def invalid_host_reason(name: ColumnOrName) -> Column:
    """Return the reason a normalized host name is invalid, or null if it is valid."""
    name = as_column(name)
    return first_matching_label(
        {
            "too_short": length(name) < MIN_NAME_LENGTH,
            "bad_characters": ~matches(name, HOST_CHARACTERS),
            "database_name": name.endswith(DATABASE_SUFFIX),
        }
    )
