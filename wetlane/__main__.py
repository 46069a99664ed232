import sys

from wetlane.cli import main

sys.exit(main())
