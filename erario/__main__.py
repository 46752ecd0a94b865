from erario.cli import main

main()
