"""Message templates and rendering for the text feeds."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

# Message templates with column names as placeholders. match_clock already includes its square brackets.
GOAL = "GOOOOOOOOOOOOOOOOL! [{match_id} | Tempo: {match_clock}] -- PLACAR: Team A {goals_home} x {goals_away} Team B"
SHOT = "[ALERTA | {match_id} | Tempo: {match_clock}] Finalização do time '{team}'!"
CARD = "[AVISO | {match_id} | Tempo: {match_clock}] Cartão aplicado para '{team}'!"
INSIGHT_TEMPLATE = "[INSIGHT | {match_id} | Tempo: {match_clock}] {insight} detectada da equipe: {team}!"
PASS = "{match_clock} Jogador {passer} tocou a bola para {receiver}"


def render_message(template: str) -> Column:
    """Render ``template`` with the row's column values. Nulls are rendered as the string ``null``."""
    parts = []
    for literal_text, col_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if col_name:
            parts.append(coalesce(col(col_name).cast("string"), lit("null")))
    return concat(*parts)
