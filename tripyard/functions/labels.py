"""Readable names for payment codes and zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.numeric import col_

# Payment codes and their slugs, as the trip data dictionary defines them.
PAYMENT_SLUGS = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided",
}

# Display names of the payment slugs and of the codes themselves.
PAYMENT_NAMES = {
    "credit_card": "Credit Card",
    "cash": "Cash",
    "no_charge": "No Charge",
    "dispute": "Dispute",
    "unknown": "Unknown",
    "voided": "Voided",
    "1": "Credit Card",
    "2": "Cash",
    "3": "No Charge",
    "4": "Dispute",
    "5": "Unknown",
    "6": "Voided",
}


def _literal_map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def payment_slug(code: Column | str) -> Column:
    """Slug of a payment code; an unmapped code becomes its decimal text."""
    code = col_(code)
    return F.coalesce(
        F.try_element_at(_literal_map(PAYMENT_SLUGS).cast("map<bigint,string>"), code.cast("bigint")),
        code.cast("string"),
    )


def payment_label(value: Column | str) -> Column:
    """Display name of a slug or code; unmapped values pass through unchanged."""
    value = col_(value).cast("string")
    return F.coalesce(F.try_element_at(_literal_map(PAYMENT_NAMES), value), value)


def zone_label(zone_id: Column | str, name: Column | str, borough: Column | str) -> Column:
    """``name (borough)``; the name alone without a borough; ``Zone <id>`` without a name."""
    name, borough = col_(name), col_(borough)
    return (
        F.when(name.isNull(), F.concat(F.lit("Zone "), col_(zone_id).cast("string")))
        .when(borough.isNull(), name)
        .otherwise(F.concat(name, F.lit(" ("), borough, F.lit(")")))
    )


def zone_display_name(zone_id: Column | str, name: Column | str) -> Column:
    """The zone name, or ``Zone <id>`` when it is unknown."""
    return F.coalesce(col_(name), F.concat(F.lit("Zone "), col_(zone_id).cast("string")))
