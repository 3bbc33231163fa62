import sys

from marginscope.cli import main

sys.exit(main())
