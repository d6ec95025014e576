"""Iterative algorithms and statistical models.

Iterations are checkpointed to the shared workspace, which keeps query plans from growing and limits recomputation
after an executor failure to one step. Only scalars, such as convergence metrics or a few coefficients, are collected
to the driver.
"""
