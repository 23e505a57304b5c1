from starwright.cli import main

raise SystemExit(main())
