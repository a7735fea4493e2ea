"""Makes the plain-Python versions importable for tests and Spark's workers."""

import os
import sys

sys.path.insert(0, os.path.dirname(__file__))
