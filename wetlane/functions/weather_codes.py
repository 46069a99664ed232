"""Labels for WMO weather codes and for the phase of the day."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish labels of the WMO weather codes, as stored in the mart.
STANDARD_LABELS = {
    0: "Despejado",
    1: "Mayormente despejado",
    2: "Parcialmente nublado",
    3: "Nublado",
    45: "Niebla",
    48: "Niebla con escarcha",
    51: "Llovizna leve",
    53: "Llovizna moderada",
    55: "Llovizna intensa",
    61: "Lluvia leve",
    63: "Lluvia moderada",
    65: "Lluvia intensa",
    71: "Nevada leve",
    73: "Nevada moderada",
    75: "Nevada intensa",
    77: "Granizo",
    80: "Chubasco leve",
    81: "Chubasco moderado",
    82: "Chubasco intenso",
    85: "Chubasco de nieve leve",
    86: "Chubasco de nieve intenso",
    95: "Tormenta",
    96: "Tormenta con granizo leve",
    99: "Tormenta con granizo intenso",
}
UNKNOWN_LABEL = "Desconocido"

# Labels for point lookups: six codes are worded differently and code 86 has no label.
VERBOSE_LABELS = {
    **{code: label for code, label in STANDARD_LABELS.items() if code != 86},
    0: "Cielo despejado",
    1: "Principalmente despejado",
    80: "Chubascos leves",
    81: "Chubascos moderados",
    82: "Chubascos violentos",
    85: "Chubascos de nieve leves",
}

DAYTIME = "Día"
NIGHTTIME = "Noche"
UNKNOWN_PHASE = "?"


def _label(code_col: str, labels: Mapping[int, str]) -> str:
    entries = ", ".join(f"{code}, '{label}'" for code, label in labels.items())
    return f"try_element_at(map({entries}), `{code_col}`)"


def standard_label_sql(code_col: str = "weather_code") -> str:
    return f"coalesce({_label(code_col, STANDARD_LABELS)}, '{UNKNOWN_LABEL}')"


def standard_label(code_col: str = "weather_code") -> Column:
    """Map a weather code to its mart label. Unknown and null codes map to `Desconocido`."""
    return F.expr(standard_label_sql(code_col))


def verbose_label(code_col: str = "weather_code") -> Column:
    """Map a weather code to its lookup label, falling back to e.g. `WMO 86` if unmapped and `WMO None` if null."""
    return F.expr(
        f"coalesce({_label(code_col, VERBOSE_LABELS)}, concat('WMO ', coalesce(string(`{code_col}`), 'None')))"
    )


def day_phase(epoch_col: str, sunrise_col: str, sunset_col: str) -> Column:
    """Label a time as day (sunrise to sunset, inclusive) or night; unknown if an input is null or a bound is 0."""
    epoch = F.col(epoch_col)
    sunrise = F.col(sunrise_col)
    sunset = F.col(sunset_col)
    phase = F.when(epoch.between(sunrise, sunset), DAYTIME).otherwise(NIGHTTIME)
    return F.when(epoch.isNotNull() & (sunrise != 0) & (sunset != 0), phase).otherwise(
        UNKNOWN_PHASE
    )
