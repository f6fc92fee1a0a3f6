from pulsevault.cli import main

main()
