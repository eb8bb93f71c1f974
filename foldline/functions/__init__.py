"""Column expressions shared by the operators."""

from foldline.functions.columns import *
