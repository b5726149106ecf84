"""Given names by gender and script, titles, and syllables for invented surnames."""

GIVEN = {
    ("latin", "f"): "Alice Amelia Anna Anja Beatriz Camille Carmen Caroline Charlotte Chloe Claire Elena Elizabeth Emily "
                    "Emma Greta Hannah Heidi Ingrid Isabel Jane Jennifer Jessica Julia Karin Katharina Laura Linda Lucia "
                    "Maria Marie Martina Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie Susan Ursula",
    ("latin", "m"): "Alexander Andreas Antonio Carlos Charles Christian Daniel David Diego Fernando Francisco George "
                    "Hans Henri Henry Jacques James Javier Jean John Joseph Juan Jürgen Karl Klaus Louis Luis Manuel "
                    "Mark Michael Miguel Nicolas Otto Pablo Paul Peter Philippe Pierre Richard Robert Thomas William",
    ("cyrillic", "f"): "Анна Галина Екатерина Елена Ирина Людмила Мария Надежда Наталья Ольга Светлана Татьяна",
    ("cyrillic", "m"): "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей",
    ("greek", "f"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία",
    ("greek", "m"): "Ανδρέας Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
}
GIVEN = {kind: names.split() for kind, names in GIVEN.items()}

TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа", "Κύριος", "Κυρία"]

SYLLABLES = {
    "latin": "bar bel ber bor cal cor dal del dor far fel gar gor hal hel kar kel lan lin lor mal mar mel mor nal nor "
             "per ran rel rin ros sal sel sor tal tar ter tor val ver vor wal wen zel",
    "cyrillic": "бар бел вер вол гор дан дор жар зор кал кор лан лев мар мел нов пар рог рин сав сел тар тор хол",
    "greek": "βαρ γαλ δαρ θεο καλ καρ λαμ μαν μελ νικ παλ παν ριν σαρ στα ταρ φιλ χαρ",
}
SYLLABLES = {script: parts.split() for script, parts in SYLLABLES.items()}
