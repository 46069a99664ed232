"""Command-line interface for running the full pipeline, individual steps, streaming jobs and queries."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from wetlane.cli.arguments import build_parser
from wetlane.cli.commands import ChecksFailed
from wetlane.plans.staging import UnparseableValueError
from wetlane.session import build_session

log = logging.getLogger(__name__)
