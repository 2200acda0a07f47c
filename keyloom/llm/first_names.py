"""Common first names, one group for each gender and script; a name is replaced by another of its group.

Names that are also everyday words or places, such as Grace or Austin, are left out.
"""

from __future__ import annotations

_MALE = """
Aaron Abdul Abraham Adam Adrian Ahmed Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfred Ali Allan Allen Alvin Anders Andreas Andrew Andrzej André Andrés Andy Angelo Anthony
Antoine Anton Antonio António Arjun Arnold Arthur Arturo Axel Barry Bartosz Benjamin Bernard Bernd Bernhard Bjørn Bradley Brandon Brendan Brian Bruce Bruno Bryan Calvin Carl Carlo Carlos Cedric Cesar
Charles Chris Christian Christoph Christophe Christopher Claude Claudio Colin Connor Craig Curtis Damien Daniel Daniele Dario Darren Dave David Dennis Derek Didier Diego Dieter Dimitri Dirk Dmitry Dominic
Donald Douglas Duncan Dylan Eduardo Edward Edwin Elias Elliot Emil Emmanuel Enrico Enrique Eric Erik Ernest Ernst Ethan Eugene Evan Fabian Federico Felipe Felix Ferdinand Fernando Filip Florian Francesco
Francis Francisco Franck Franz François Fred Frederick Friedrich Fritz Gabriel Gareth Gary Geoffrey Georg George Georges Gerald Gerard Gerhard Gianni Gilbert Giorgio Giovanni Giuseppe Glenn Gordon Graham Greg
Gregory Guillaume Guillermo Gustav Gustavo Guy Hans Harald Harold Harry Hassan Hector Heinrich Heinz Helmut Henri Henrik Henry Herbert Herman Hiroshi Howard Hugo Ian Ibrahim Ignacio Igor Isaac Ismail Ivan Jack
Jacob Jacques Jakob Jakub James Jamie Jan Jared Jason Javier Jean Jeff Jeffrey Jens Jeremy Jerome Jerry Jesse Jim Jimmy Joachim Joe Joel Johan Johann Johannes John Johnny Jon Jonas Jonathan Jorge Joseph Joshua José
João Juan Jukka Julian Julien Julio Jürgen Karl Keith Kenneth Kenji Kevin Klaus Krzysztof Kurt Kyle Lars Laurent Lawrence Leo Leon Leonard Leonardo Liam Lorenzo Louis Luca Lucas Ludwig Luis Luiz Lukas Luke Maciej
Magnus Manfred Manuel Marc Marcel Marcelo Marco Marcus Mario Marius Mark Markus Martin Marvin Massimo Mateusz Matteo Matthew Matthias Mathieu Maurice Max Maximilian Michael Michal Michel Miguel Mikael Mike Mikhail
Milan Mohamed Mohammad Mohammed Muhammad Mustafa Nathan Nathaniel Neil Nicholas Nick Nicolas Niels Nigel Nikolai Nils Noah Norman Olaf Oleg Oliver Olivier Omar Oscar Oskar Otto Owen Pablo Paolo Pascal Patrick
Paul Paulo Pavel Pedro Per Peter Petr Phil Philip Philippe Phillip Pierre Pietro Piotr Rafael Rainer Rajesh Ralph Ramon Raphael Raul Ravi Raymond Reinhard René Ricardo Richard Rob Robert Roberto Rodrigo Roger
Roland Rolf Roman Ronald Ross Rudolf Rupert Russell Ryan Salvatore Sam Samuel Sandro Sanjay Scott Sean Sebastian Sergei Sergio Seth Simon Stanley Stefan Stefano Stephan Stephen Steve Steven Stuart Sven Takashi
Ted Terence Terry Theodore Thierry Thomas Tim Timothy Tobias Todd Tom Tomas Tomasz Tommy Tony Travis Trevor Tyler Ulrich Umberto Uwe Valentin Victor Viktor Vincent Vincenzo Vladimir Walter Warren Wayne Werner
Wilhelm William Wolfgang Xavier Yann Yusuf Yves Zachary
"""
_FEMALE = """
Abigail Adriana Agnes Agnieszka Aisha Alexandra Alexis Alice Alicia Alison Allison Amanda Amelia Amy Ana Anastasia Andrea Angela Angelica Anita Anja Ann Anna Anne Annette Annie Antonia Ashley Astrid Audrey Barbara
Beatrice Beatriz Bernadette Beth Bettina Beverly Birgit Brenda Bridget Brigitte Brittany Camila Camille Carla Carmen Carol Caroline Catherine Cathy Cecilia Chantal Charlotte Chiara Chloe Christina Christine Cindy
Claire Clara Claudia Colleen Connie Courtney Cristina Cynthia Dagmar Danielle Daniela Deborah Debra Denise Diana Diane Dolores Donna Dora Doris Dorothy Edith Eileen Elaine Eleanor Elena Elisa Elisabeth Elizabeth
Ellen Elsa Emilia Emily Emma Erica Erika Esther Eva Evelyn Fatima Fernanda Fiona Franziska Françoise Frieda Gabriela Gabriele Gabriella Gertrud Gillian Giulia Gloria Greta Gudrun Hannah Harriet Heather Heidi Heike
Helen Helena Helga Hilary Hélène Ingrid Irena Irene Irina Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmine Jeanne Jennifer Jenny Jessica Jill Joan Joanna Joanne Josephine Joyce Juana Judith Judy
Julia Julie Juliette Karen Karin Katarina Kate Katharina Katherine Kathleen Kathryn Katie Katja Kayla Kelly Kerstin Kimberly Kirsten Kristen Kristin Kristina Larissa Laura Lauren Leila Lena Leslie Leticia Linda
Lisa Liz Lorena Lorraine Louise Lucia Lucie Lucy Luisa Lydia Lynn Magdalena Maggie Manuela Margaret Margarita Margot Maria Mariana Marie Marina Marion Marlene Marta Martha Martina Mary María Megan Melanie Melissa
Michaela Michelle Mila Miriam Molly Monica Monika Monique Nadia Nadine Nancy Naomi Natalia Natalie Natasha Nathalie Nicole Nina Nora Olga Olivia Pamela Patricia Paula Pauline Petra Phyllis Pilar Priya Rachel
Rebecca Regina Renate Renée Rita Roberta Rosa Rosemary Ruth Sabine Sabrina Samantha Sandra Sara Sarah Shannon Sharon Sheila Shirley Silvia Simone Sofia Sonia Sophia Sophie Stefanie Stella Stephanie Susan Susanne
Suzanne Svetlana Sylvia Sylvie Tamara Tanja Tanya Tatiana Teresa Theresa Tina Tracy Ulrike Ursula Valentina Valerie Vanessa Vera Veronica Veronika Victoria Vivian Wendy Yolanda Yuki Yvonne Zoe Zuzana
"""
_MALE_CYRILLIC = """
Александр Алексей Анатолий Андрей Антон Аркадий Артём Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван
Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тарас Тимур Фёдор Эдуард Юрий Яков Ярослав
"""
_FEMALE_CYRILLIC = """
Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита
Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара Татьяна Ульяна Юлия Яна
"""
FIRST_NAMES = tuple(tuple(group.split()) for group in (_MALE, _FEMALE, _MALE_CYRILLIC, _FEMALE_CYRILLIC))
