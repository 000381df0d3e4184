import sys

from cartwheel.jobs import main

sys.exit(main())
