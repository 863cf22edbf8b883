"""The five filters shared by all report pages, and the classification used by the soil filter."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, when

from safralake.functions.columns import all_of
from safralake.operators.quantiles import compute_tercile_cuts, tercile_label
from safralake.plans.star.facts import MUNICIPALITY_YEAR_KEY, read_crop_fact
from safralake.plans.territory.dimension import build_municipality_years, read_dimension
from safralake.storage import materialize

SOIL_CLASSES = ("baixo", "medio", "alto")
NO_SOIL_DATA = "sem_dado"


def with_soil_class(
    df: DataFrame, group_keys: Sequence[str] = ("ano",), peers: DataFrame | None = None
) -> DataFrame:
    """Add ``classe_solo``, each crop row's soil-carbon tercile within its group.

    A group is a year, or a year and crop. Panel rows without a soy fact get a null class. If ``df``
    is a subset of its groups, pass the full groups as ``peers``; otherwise materialize ``df``.
    """
    # The cut points have one row per study year and crop, so they are safe to broadcast.
    cuts = broadcast(
        compute_tercile_cuts(
            df if peers is None else peers, group_keys, "carbono_solo_t_ha"
        )
    )
    no_data_label = when(isnotnull("tem_dado_producao"), NO_SOIL_DATA)
    label = coalesce(tercile_label("carbono_solo_t_ha", SOIL_CLASSES), no_data_label)
    return df.join(cuts, list(group_keys), "left").select(
        *df.columns, label.alias("classe_solo")
    )


@dataclass(frozen=True)
class Slice:
    """The allowed value or values for each report filter; ``None`` disables a filter.

    Filters are combined with AND. Soil classes are assigned before filtering, so they are
    consistent across slices.
    """

    uf: str | Sequence[str] | None = None
    regiao: str | Sequence[str] | None = None
    ano: int | Sequence[int] | None = None
    codigo_ibge: int | Sequence[int] | None = None
    classe_solo: str | Sequence[str] | None = None

    def filters(self) -> dict[str, list]:
        """Return the allowed values for each active filter."""
        return {
            name: [values] if isinstance(values, str | int) else list(values)
            for name, values in asdict(self).items()
            if values is not None
        }

    @classmethod
    def around(cls, slices: Iterable["Slice"]) -> "Slice":
        """Return the narrowest slice containing all of ``slices``, which must not be empty."""
        all_filters = [slice_.filters() for slice_ in slices]
        common_names = set.intersection(*map(set, all_filters))
        return cls(
            **{
                name: [value for filters in all_filters for value in filters[name]]
                for name in common_names
            }
        )

    def condition(self, *names: str) -> Column:
        """Build a predicate on soil-classified panel rows from all filters, or only ``names``."""
        filters = self.filters().items()
        return all_of(
            col(name).isin(values)
            for name, values in filters
            if not names or name in names
        )

    def of_panel(self, panel: DataFrame) -> DataFrame:
        """Filter a complete panel to the rows in this slice."""
        classified_df = (
            panel if self.classe_solo is None else with_soil_class(materialize(panel))
        )
        return classified_df.filter(self.condition()).select(*panel.columns)

    def of_rows(
        self, df: DataFrame, source: str, dimension: DataFrame | None = None
    ) -> DataFrame:
        """Keep rows whose ``codigo_ibge`` and ``ano`` are in this slice; no-op without filters."""
        if self == Slice():
            return df
        spark = df.sparkSession
        dimension = read_dimension(spark, source) if dimension is None else dimension
        panel = build_municipality_years(dimension, "uf", "regiao")
        if self.classe_solo is not None:
            panel = panel.join(
                read_crop_fact(spark, source), MUNICIPALITY_YEAR_KEY, "left"
            )
        return df.join(self.of_panel(panel), MUNICIPALITY_YEAR_KEY, "left_semi").select(
            *df.columns
        )
