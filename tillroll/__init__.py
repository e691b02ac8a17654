"""Daily retail sales processing on Apache Spark.

Sales dumps are validated, incomplete sales are held until a correction arrives, and the rest
are priced, converted to US dollars and reported on.
"""

from tillroll.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
