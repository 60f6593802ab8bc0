import sys

from dugout.cli import main

sys.exit(main())
