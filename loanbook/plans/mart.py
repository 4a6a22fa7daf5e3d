"""The mart as lazily built DataFrames over one set of sources.

``MartFrames`` builds each dimension and fact at most once per instance, as
a lazy plan; nothing runs until a result is written or collected. Reports
that start from the facts use it so that the facts are declared in one place.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanbook.config import DEFAULT_CONFIG, MartConfig
from loanbook.plans import dimensions as D
from loanbook.plans import facts as FX
from loanbook.session import reliable_checkpoint
from loanbook.sources.raw import read_sources


class MartFrames:
    # Tables whose plans are expensive and not already materialised by their builder: the two
    # facts without surrogate keys. The keyed tables (officer, client, instalment) are numbered
    # from a checkpoint, and the other dimensions are generated or read from short lists.
    EXPENSIVE = ("fact_loan", "fact_disbursement")

    def __init__(self, spark: SparkSession, src: dict[str, DataFrame] | str, cfg: MartConfig = DEFAULT_CONFIG,
                 stored: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.cfg = cfg
        self._src = src
        self._stored = dict(stored or {})

    def source(self, name: str) -> DataFrame:
        if isinstance(self._src, str):
            self._src = _LazySources(self.spark, self._src)
        return self._src[name]

    @property
    def src(self):
        if isinstance(self._src, str):
            self._src = _LazySources(self.spark, self._src)
        return self._src

    def _pick(self, name: str, build):
        return self._stored[name] if name in self._stored else build()

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return self._pick("dim_calendar", lambda: D.dim_calendar(self.spark, self.cfg.calendar_start,
                                                                 self.cfg.calendar_end))

    @cached_property
    def dim_branch(self) -> DataFrame:
        return self._pick("dim_branch", lambda: D.dim_branch(self.source("branch"), self.cfg.branch_labels))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._pick("dim_product", lambda: D.dim_product(self.source("product")))

    @cached_property
    def dim_officer(self) -> DataFrame:
        return self._pick("dim_officer", lambda: D.dim_officer(self.source("officer"), self.source("branch"),
                                                               self.cfg.recovery_codes))

    @cached_property
    def dim_client(self) -> DataFrame:
        return self._pick("dim_client", lambda: D.dim_client(self.source("adherent"), self.source("individual"),
                                                             self.source("company"), self.source("member_group")))

    @cached_property
    def dim_arrears_class(self) -> DataFrame:
        return self._pick("dim_arrears_class", lambda: D.dim_arrears_class(self.spark, self.cfg.class_bounds,
                                                                           self.cfg.par_thresholds))

    @cached_property
    def dim_snapshot(self) -> DataFrame:
        return self._pick("dim_snapshot", lambda: D.dim_snapshot(self.spark, self.cfg.snapshot_dates))

    @cached_property
    def fact_loan(self) -> DataFrame:
        return self._pick("fact_loan", lambda: FX.fact_loan(self.src, self.dim_officer, self.dim_client, self.cfg))

    @cached_property
    def fact_installment(self) -> DataFrame:
        return self._pick("fact_installment", lambda: FX.fact_installment(self.src, self.dim_officer, self.cfg))

    @cached_property
    def fact_disbursement(self) -> DataFrame:
        return self._pick("fact_disbursement", lambda: FX.fact_disbursement(
            self.src, self.dim_officer, self.dim_client, self.dim_snapshot, self.cfg))

    def loan_rows(self, *keys: str) -> DataFrame:
        """The rows of fact_loan with at least the named ones of officer_id, client_id and product_code.

        Reports that need no keys so avoid numbering the dimensions behind them.
        """
        if "fact_loan" in self._stored or "fact_loan" in self.__dict__:
            return self.fact_loan
        return FX.loan_rows(self.src, self.cfg, "product_code" in keys,
                            self.dim_officer if "officer_id" in keys else None,
                            self.dim_client if "client_id" in keys else None)

    def installment_rows(self, officer: bool = False) -> DataFrame:
        """The rows of fact_installment without their number; officer and product only where wanted."""
        if "fact_installment" in self._stored or "fact_installment" in self.__dict__:
            return self.fact_installment
        return FX.installment_rows(self.src, self.dim_officer if officer else None, self.cfg)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        from loanbook.schemas import MART_TABLES
        return {t: self.table(t) for t in MART_TABLES}

    def materialised_tables(self) -> dict[str, DataFrame]:
        """The ten tables, with the expensive ones computed once into the shared checkpoint folder.

        Audits read every table several times; checkpointing first means the
        facts are computed once, and a lost executor re-reads the checkpoint
        instead of recomputing the sources.
        """
        return {t: reliable_checkpoint(df) if t in self.EXPENSIVE else df for t, df in self.tables().items()}


class _LazySources(dict):
    """Source tables read on first use, so a job only opens the tables it needs."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__()
        self._spark = spark
        self._location = location

    def __missing__(self, name: str) -> DataFrame:
        df = read_sources(self._spark, self._location, [name])[name]
        self[name] = df
        return df
