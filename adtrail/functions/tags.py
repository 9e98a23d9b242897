"""Tags carried in campaign names.

A campaign name is a record `<label>$<source>$<medium>$<campaign>`, where
`<campaign>` may be a comma list of A/B test tags.  A one-off campaign's name
starts with its send day written `yyMMdd_`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variation name the campaign API uses for the hold-out group.
CONTROL_GROUP = "Control Group"

# One-off campaign names: six ASCII digits, an underscore, then at least one character.
ONE_OFF_PATTERN = r"(?s)^[0-9]{6}_.+"


def name_parts(name: Column) -> Column:
    """Split on every `$`, keeping empty parts and white space."""
    return F.split(name, r"[$]", -1)


def utm_tags(name: Column) -> tuple[Column, Column, Column, Column]:
    """(source, medium, campaign, well_formed): the last three parts of a name
    with four or more parts, else three empty strings and well_formed false."""
    parts = name_parts(name)
    ok = F.size(parts) > 3
    pick = [F.when(ok, F.element_at(parts, -n)).otherwise(F.lit("")) for n in (3, 2, 1)]
    return pick[0], pick[1], pick[2], ok


def ab_tags(utm_campaign: Column) -> Column:
    """A/B test tags: the UTM campaign split on every comma, untrimmed, empties kept."""
    return F.split(utm_campaign, ",", -1)


def short_key(day: Column) -> Column:
    return F.date_format(day, "yyMMdd")


def is_one_off_for(name: Column, day: Column) -> Column:
    """Name of a one-off campaign sent on `day`."""
    return name.rlike(ONE_OFF_PATTERN) & name.startswith(short_key(day))


def one_off_day(name: Column) -> Column:
    """Send day of a one-off campaign's name; NULL for other names and impossible days."""
    return F.when(name.rlike(ONE_OFF_PATTERN), F.try_to_date(F.substring(name, 1, 6), "yyMMdd"))


def is_control(variation_name: Column) -> Column:
    return F.coalesce(variation_name == F.lit(CONTROL_GROUP), F.lit(False))


def variation_utm_tag(variation_name: Column, utm_campaign: Column) -> Column:
    """UTM campaign of a single-channel variation: '' when unnamed, its own name
    when it is one of the campaign's A/B tags, else the whole tag."""
    unnamed = variation_name.isNull() | (variation_name == "")
    listed = F.array_contains(ab_tags(utm_campaign), variation_name)
    return F.when(unnamed, F.lit("")).when(listed, variation_name).otherwise(utm_campaign)
