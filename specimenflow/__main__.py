import sys

from specimenflow.cli import main

sys.exit(main())
