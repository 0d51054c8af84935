"""Matrix-factorization recommendations on Spark, from rating log ingestion to serving."""

from factorloom.model import FactorModel, Factors
from factorloom.settings import FitSettings

__all__ = ["FactorModel", "Factors", "FitSettings"]
