from placeharvest.cli import main

main()
