"""Panel analytics and forecasting on Spark for air-quality and mortality data.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` handles I/O,
``models`` fits and scores forecasters, and ``plans`` and ``streaming`` compose these into jobs.
"""

from panelcast.spec import PanelSpec

__all__ = ["PanelSpec"]
