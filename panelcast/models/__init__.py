"""Multi-step forecasters: sample preparation, distributed training, scoring and persistence.

Samples are never collected to the driver. Tasks reduce them to aggregates whose size depends only on
the model, and only those aggregates and the fitted weights leave the executors.
"""
