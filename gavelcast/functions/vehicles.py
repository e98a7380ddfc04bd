"""Column expressions for vehicle attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_extract,
    try_element_at,
    upper,
    when,
    year,
)

from gavelcast.functions.numbers import whole_number
from gavelcast.functions.text import OTHER, strip_whitespace

# Maps the prefix of an upper-cased colour description to its standard colour.
COLOR_PREFIXES = {
    "BLANCO": "BLANCO",
    "NEGRO": "NEGRO",
    "GRIS": "GRIS",
    "PLATA": "PLATEADO",
    "PLATEADO": "PLATEADO",
    "ROJO": "ROJO",
    "AZUL": "AZUL",
    "VERDE": "VERDE",
    "AMARILLO": "AMARILLO",
    "BEIGE": "BEIGE",
    "CAFE": "CAFE",
}

# Placeholder values entered when a vehicle has no plate.
PLACEHOLDER_PLATES = ("", "SIN PATENTE", "S/P")


def color_bucket(color: Column) -> Column:
    """Map the untrimmed text to one of ten standard colours by prefix, defaulting to ``OTRO``."""
    prefix = regexp_extract(upper(color), rf"\A({'|'.join(COLOR_PREFIXES)})", 1)
    color_map = create_map(
        *[lit(value) for pair in COLOR_PREFIXES.items() for value in pair]
    )
    return coalesce(try_element_at(color_map, prefix), lit(OTHER))


def vehicle_age(auction_date: Column, model_year: Column) -> Column:
    """Return the auction year minus the model year parsed from text, or null if either is unknown."""
    return year(auction_date).cast("bigint") - whole_number(model_year)


def vehicle_identity(plate: Column) -> Column:
    """Normalize a plate for matching a vehicle across auctions; placeholders become null."""
    normalized = upper(strip_whitespace(plate))
    return when(~normalized.isin(*PLACEHOLDER_PLATES), normalized)
